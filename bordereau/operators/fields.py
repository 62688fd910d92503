"""Convert custom fields, stored as name-value rows per segment, to JSON arrays or columns.

A field may belong to a repeating group. `parent_name` then names the group, such as `drivers`, and
`parent_locator` identifies one instance of it. Rows with `is_group` set are only markers for an instance.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    bool_or,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    from_json,
    lit,
    map_entries,
    map_keys,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from bordereau.functions.columns import collection_literal
from bordereau.operators.joins import HotKeys
from bordereau.sources.schemas import LEVELS
from bordereau.sources.scratch import materialize

FIELD_LIST_SCHEMA = "array<struct<parent_name: string, parent_locator: string, field_name: string, id: bigint, field_value: string>>"
SEPARATOR = ";"
SEGMENT_KEYS = tuple(f"{level}_characteristics_locator" for level in LEVELS)

_SEGMENT_JOIN_KEYS = ("characteristics_locator", "entity")


def pack_field_lists(
    fields: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return one row per segment, with its fields in `output_col` as a compact JSON array ordered by id."""
    entries = expr("""
        sort_array(collect_list(struct(id, struct(
            coalesce(parent_name, '') AS parent_name,
            coalesce(parent_locator, '') AS parent_locator,
            field_name,
            id,
            field_value) AS entry))).entry
        """)
    values = fields.where(
        " AND ".join(["is_group = false", *(f"{key} IS NOT NULL" for key in keys)])
    )
    return values.groupBy(*keys).agg(
        to_json(entries, {"ignoreNullFields": "false"}).alias(output_col)
    )


def unpack_field_lists(df: DataFrame, json_col: str) -> DataFrame:
    """Explode a column of JSON field lists to one row per field, with a 1-based `position`.

    A null list produces no rows. A malformed list fails the job.
    """
    entries = from_json(json_col, FIELD_LIST_SCHEMA, {"mode": "FAILFAST"})
    keep_cols = [column for column in df.columns if column != json_col]
    return df.select(*keep_cols, posexplode(entries).alias("_index", "_entry")).select(
        *keep_cols,
        (col("_index") + 1).alias("position"),
        *(
            f"_entry.{name}"
            for name in (
                "id",
                "parent_name",
                "parent_locator",
                "field_name",
                "field_value",
            )
        ),
    )


def pivot_fields(
    fields: DataFrame, keys: Sequence[str], field_names: Sequence[str], output_col: str
) -> DataFrame:
    """Pivot `field_names` into the struct `output_col`, one row per group. Duplicate fields keep the maximum value."""
    values = (
        F.max(when(col("field_name") == name, col("field_value"))).alias(name)
        for name in field_names
    )
    return fields.groupBy(*keys).agg(struct(*values).alias(output_col))


def last_field_value(
    fields: DataFrame, key: str, field_name: str, parse: Callable[[str], Column]
) -> DataFrame:
    """Return each segment's latest value of a field, parsed with `parse`, in a column named after the field."""
    values = fields.where((col("field_name") == field_name) & ~col("is_group"))
    return values.groupBy(key).agg(max_by(parse("field_value"), "id").alias(field_name))


def field_cells(
    fields: DataFrame, columns: Sequence[str] | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `Mart.custom_fields()` to one row per segment, with a `cells` map from column name to value.

    An ungrouped field maps to the column `<entity>_<field>` and a grouped one to `<entity>_<group>_<n>_<field>`,
    where `n` numbers the segment's instances of the group by their lowest field id. Values that share a cell
    are concatenated in id order. If `columns` is given, other values are filtered out before the first shuffle
    and later instances before the second, so a segment may have any number of them. The `carried` columns must
    have one value per segment, and are passed through to the output.
    """
    keys = (*_SEGMENT_JOIN_KEYS, *carried)
    values = fields.where("is_group = false").dropna(
        subset=["characteristics_locator", "field_name", "field_value"]
    )
    cell_rows = (
        _assign_all_cells(values, keys)
        if columns is None
        else _assign_selected_cells(values, keys, columns)
    )
    # Most cells have one value. Otherwise cell `n` spans the offsets `borders[n]` to `borders[n + 1]`, end exclusive.
    offsets_sql = "filter(sequence(0, size(placed)), i -> get(placed, i).cell IS DISTINCT FROM get(placed, i - 1).cell)"
    cell_values_sql = "transform(sequence(borders[n], borders[n + 1] - 1), i -> placed[i].field_value)"
    concat_sql = (
        f"transform(names, (name, n) -> array_join({cell_values_sql}, '{SEPARATOR}'))"
    )
    return (
        cell_rows.groupBy(*keys)
        .agg(expr("sort_array(collect_list(struct(cell, id, field_value))) AS placed"))
        .withColumn("names", array_distinct("placed.cell"))
        .withColumn(
            "borders", expr(f"if(size(names) < size(placed), {offsets_sql}, NULL)")
        )
        .selectExpr(
            *keys,
            f"map_from_arrays(names, if(borders IS NULL, placed.field_value, {concat_sql})) AS cells",
        )
    )


def get_cell_names(cells: DataFrame) -> list[str]:
    """Collect the distinct column names in a `field_cells` result, sorted by level and then by name."""
    rows = cells.select(explode(map_keys("cells")).alias("name")).distinct().collect()
    return sorted((row.name for row in rows), key=_column_sort_key)


def materialize_with_cells(
    dfs: Sequence[DataFrame], fields: DataFrame
) -> list[tuple[DataFrame, DataFrame]]:
    """Materialize DataFrames that have the `SEGMENT_KEYS`, and pair each with the `field_cells` of its segments.

    One query materializes all the rows, so a lookup shared by the inputs is read and shuffled once. A second query
    materializes the cells, once per segment regardless of how many inputs contain it.
    """
    filters = {f"_in_set_{i}": col("_set") == i for i in range(len(dfs))}
    tagged = (df.withColumn("_set", lit(i)) for i, df in enumerate(dfs))
    combined = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged),
        "rows-to-flatten",
    )
    flags = (bool_or(is_member).alias(flag) for flag, is_member in filters.items())
    segments = (
        _unpivot_segments(combined, "_set").groupBy(*_SEGMENT_JOIN_KEYS).agg(*flags)
    )
    cells = materialize(
        field_cells(
            fields.join(segments, list(_SEGMENT_JOIN_KEYS)), carried=list(filters)
        ),
        "field-cells",
    )
    return [
        (combined.where(is_member).select(df.columns), cells.where(flag).drop(*filters))
        for df, (flag, is_member) in zip(dfs, filters.items())
    ]


def flatten_fields(
    df: DataFrame,
    fields: DataFrame,
    keep_cols: Sequence[str],
    columns: Sequence[str] | None = None,
    hot: HotKeys | None = None,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Return `keep_cols` followed by custom field columns, one row per input row. `df` must have the `SEGMENT_KEYS`.

    `columns` defaults to every field column on the input's segments, with no limit. The cells of all levels are
    materialized eagerly. They stay sparse through every shuffle, and are expanded to columns only in the last step.
    Pass `hot` if the skewed segment keys are already known, and `cells` if `df` comes from `materialize_with_cells`.
    """
    if cells is None:
        if columns is None:
            df = materialize(df, "rows-to-flatten")
            fields = fields.join(
                _unpivot_segments(df).distinct(), list(_SEGMENT_JOIN_KEYS), "left_semi"
            )
        cells = materialize(field_cells(fields, columns), "field-cells")
    columns = get_cell_names(cells) if columns is None else columns
    hot = hot or HotKeys.find(df, SEGMENT_KEYS[:2], spread_by=SEGMENT_KEYS[2])

    dense_exprs, col_exprs = [], {}
    # The policy level is the widest, so it is joined last and shuffled least.
    for level, key in zip(reversed(LEVELS), reversed(SEGMENT_KEYS)):
        if names := [
            column
            for column in dict.fromkeys(columns)
            if _get_column_level(column) == level
        ]:
            sparse = cells.where(f"entity = '{level}'").select(
                "characteristics_locator", _to_sparse_cells(names)
            )
            sparse = sparse.toDF(key, f"{level}_cells")
            df = (
                df.join(sparse, key, "left")
                if level == "peril"
                else hot.join(df, sparse, key, "left")
            )
            dense_exprs.append(
                f"{_sparse_to_dense_sql(f'{level}_cells')} AS {level}_texts"
            )
            col_exprs |= {
                name: f"get({level}_texts, {index})" for index, name in enumerate(names)
            }
    return (
        df.selectExpr(*keep_cols, *dense_exprs)
        .selectExpr(*keep_cols, *map(col_exprs.get, columns))
        .toDF(*keep_cols, *columns)
    )


def collapse_field_columns(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Convert a `flatten_fields` result to a fixed schema, regardless of its field columns.

    The columns after `keep_cols` become `field_cells`, a sorted array of `column=value` for each non-empty cell.
    """
    headers = [
        field.metadata.get("heading", field.name)
        for field in df.schema.fields[len(keep_cols) :]
    ]
    temp_cols = [f"_cell_{i}" for i in range(len(headers))]
    values = expr(f"CAST(array({', '.join(temp_cols)}) AS array<string>)")
    pairs = zip_with(
        collection_literal(headers, "array<string>"),
        values,
        lambda header, value: when(value != "", concat_ws("=", header, value)),
    )
    return df.toDF(*keep_cols, *temp_cols).select(
        *keep_cols, sort_array(array_compact(pairs)).alias("field_cells")
    )


def _unpivot_segments(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot each row's `SEGMENT_KEYS` to one row per level, keyed as in `Mart.custom_fields()`."""
    stack_args = ", ".join(
        f"{key}, '{level}'" for level, key in zip(LEVELS, SEGMENT_KEYS)
    )
    return df.selectExpr(
        *keep_cols,
        f"stack({len(LEVELS)}, {stack_args}) AS (characteristics_locator, entity)",
    )


def _to_sparse_cells(names: Sequence[str]) -> Column:
    """Convert the `cells` map to a sorted array of `(place, text)`, where `place` is the 1-based index in `names`."""
    names_array = collection_literal(list(names), "array<string>")

    def to_sparse_entry(cell: Column) -> Column:
        return struct(
            array_position(names_array, cell["key"]).cast("int").alias("place"),
            cell["value"].alias("text"),
        )

    return sort_array(transform(map_entries("cells"), to_sparse_entry))


def _sparse_to_dense_sql(sparse_col: str) -> str:
    """Build SQL that expands a `_to_sparse_cells` array to a dense one in linear time, filling gaps with nulls."""
    gap = f"cell.place - coalesce(get({sparse_col}, n - 1).place, 0) - 1"
    return f"flatten(transform({sparse_col}, (cell, n) -> concat(array_repeat(string(NULL), {gap}), array(cell.text))))"


def _number_group_instances(
    values: DataFrame, keys: Sequence[str], entry_filter: Column
) -> DataFrame:
    """Return one row per group instance, numbered `n`, with the `entries` that match `entry_filter`."""
    entry = when(entry_filter, struct("id", "field_name", "field_value"))
    window = Window.partitionBy(*_SEGMENT_JOIN_KEYS, "parent_name").orderBy("first_id")
    return (
        values.groupBy(*keys, "parent_name", "parent_locator")
        .agg(F.min("id").alias("first_id"), collect_list(entry).alias("entries"))
        .withColumn("n", row_number().over(window))
    )


def _assign_cells(
    instances: DataFrame, keys: Sequence[str], plain: DataFrame | None = None
) -> DataFrame:
    """Return one row per grouped value in `instances` and ungrouped value in `plain`, with its `cell` name."""
    values = instances.selectExpr(
        *keys, "concat(parent_name, '_', n) AS instance", "inline(entries)"
    )
    if plain is not None:
        values = plain.selectExpr(
            *keys, "NULL AS instance", "id", "field_name", "field_value"
        ).union(values)
    return values.selectExpr(
        *keys,
        "concat_ws('_', entity, instance, field_name) AS cell",
        "id",
        "field_value",
    )


def _assign_all_cells(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign all values to cells in one scan and one shuffle. Ungrouped values form an unnamed, unnumbered group."""
    return _assign_cells(
        _number_group_instances(
            values.repartition(*_SEGMENT_JOIN_KEYS), keys, lit(True)
        ),
        keys,
    )


def _assign_selected_cells(
    values: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Assign cells only for the values that map to `columns`."""
    names = [column.partition("_")[2] for column in columns]
    # Group and field names may contain numbers too, so any number in a column name could be the instance number.
    matches = [
        match
        for name in names
        for match in re.finditer(r"_([1-9][0-9]{0,8})(?=_)", name)
    ]
    group_names = [match.string[: match.start()] for match in matches]
    field_names = [match.string[match.end() + 1 :] for match in matches]
    instances = _number_group_instances(
        values.where(col("parent_name").isin(group_names)),
        keys,
        col("field_name").isin(field_names),
    )
    return _assign_cells(
        instances.where(
            col("n") <= max((int(match[1]) for match in matches), default=0)
        ),
        keys,
        plain=values.where(col("parent_name").isNull() & col("field_name").isin(names)),
    ).where(col("cell").isin(list(columns)))


def _get_column_level(column: str) -> str:
    level = column.partition("_")[0]
    if level not in LEVELS:
        raise ValueError(
            f"a field column begins with one of {LEVELS}, unlike {column!r}"
        )
    return level


def _column_sort_key(column: str) -> tuple:
    """Return a key that sorts by level, then by name in natural order, so instance 10 follows instance 9."""
    return (
        LEVELS.index(_get_column_level(column)),
        re.sub(r"[0-9]+", lambda match: match[0].zfill(9), column),
        column,
    )
