"""Deterministic keyed tokens for pseudonymizing identifiers. They cannot be reproduced without the secret."""

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, sha2, unhex

TOKEN_PATTERN = r"\A[0-9a-f]{64}\z"

# The SHA-256 block size and the ipad/opad bytes from RFC 2104.
_BLOCK_BYTES = 64
_PADS = {"inner": 0x36, "outer": 0x5C}


def hmac_sha256(spark: SparkSession, secret: str) -> Callable[[Column], Column]:
    """Return a function that computes the hex HMAC-SHA-256 of a string column's UTF-8 bytes, preserving nulls.

    The key is passed as a DataFrame row rather than a literal to keep it out of query plans and event logs.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    key_df = spark.createDataFrame(
        pa.table(
            {name: [bytes(byte ^ pad for byte in key)] for name, pad in _PADS.items()}
        )
    )

    def compute_hmac(text: Column) -> Column:
        inner_hash = unhex(
            sha2(concat(key_df.select("inner").scalar(), text.cast("binary")), 256)
        )
        return sha2(concat(key_df.select("outer").scalar(), inner_hash), 256)

    return compute_hmac
