"""Maintains a table of peril segments by upserting periodic deliveries of new and changed rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bordereau.sources.files import Location, escape_glob
from bordereau.sources.keyed_table import KeyedTable, TableSpec
from bordereau.sources.schemas import MART_SCHEMAS, conform_to_schema

logger = logging.getLogger(__name__)

DELIVERY_SCHEMA = MART_SCHEMAS["peril_characteristics"]

_TRACKED_COLUMNS = (
    "policy_locator",
    "peril_locator",
    "premium",
    "start_timestamp",
    "end_timestamp",
    "issued_timestamp",
    "replaced_timestamp",
)
_LAYOUT = TableSpec(
    keys={"locator": "string"},
    values={
        **{
            name: (
                DELIVERY_SCHEMA[name].dataType.simpleString(),
                f"max_by({name}, last_cut)",
            )
            for name in _TRACKED_COLUMNS
        },
        "first_cut": ("bigint", "min(first_cut)"),
        "last_cut": ("bigint", "max(last_cut)"),
    },
)


def segment_history_upsert(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upserts the pending deliveries, oldest first, into the table at `output`, and returns that table.

    A delivery is a Parquet folder `source/cut=<epoch milliseconds>` with a `_SUCCESS` marker. A delivery without
    the marker is incomplete and blocks later ones. A delivery that is no newer than the table is skipped.
    `first_cut` and `last_cut` identify the deliveries that inserted a segment and last updated it.
    """
    table = KeyedTable(spark, output, _LAYOUT)
    source_dir = Location(spark, source)
    for cut_timestamp in sorted(
        int(name.removeprefix("cut=")) for name in source_dir.names("cut=*")
    ):
        if table.has_seen(cut_timestamp):
            continue
        delivery_dir = source_dir / f"cut={cut_timestamp}"
        if not (delivery_dir / "_SUCCESS").exists():
            logger.warning(
                "%s is still arriving, so it and any later deliveries wait",
                delivery_dir.path,
            )
            break
        df = conform_to_schema(
            delivery_dir.path,
            spark.read.parquet(escape_glob(delivery_dir.path)),
            DELIVERY_SCHEMA,
        )
        table.upsert(
            cut_timestamp,
            df.withColumns(
                {"first_cut": lit(cut_timestamp), "last_cut": lit(cut_timestamp)}
            ),
        )
    return table.read()
