"""Vector store and quantization of stored sentence vectors.

Quantization uses one global value range per dimension: the ranges are a d-row
aggregate (partial min/max in every task), small enough to inline into the per-row
expression, and every code is computed inside the JVM with higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRECISIONS = ("int8", "uint8", "binary", "ubinary", "float32")


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row per ``num`` with a non-NULL embedding (stored copies are equal)."""
    return vectors.filter(F.col("embedding").isNotNull()).dropDuplicates(["num"]) \
                  .select("num", "embedding")


def write_vector_store(vectors: DataFrame, path: str, partitions: int | None = None) -> None:
    """Overwrite the store at ``path`` with one row per ``num``, range-partitioned and
    sorted by ``num`` so that id-range reads skip whole files via Parquet statistics."""
    rows = vectors.dropDuplicates(["num"]).select("num", "embedding")
    n = partitions or int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (rows.repartitionByRange(n, "num").sortWithinPartitions("num")
         .write.mode("overwrite").parquet(path))


def read_vector_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("num bigint, embedding array<float>").parquet(path)


def dimension_ranges(vectors: DataFrame) -> DataFrame:
    """(dim, lo, hi): per-dimension minimum and maximum, in double precision."""
    exploded = vectors.select(F.posexplode("embedding").alias("dim", "x"))
    return exploded.groupBy("dim").agg(F.min(F.col("x").cast("double")).alias("lo"),
                                       F.max(F.col("x").cast("double")).alias("hi"))


def _ranges_literal(ranges: DataFrame):
    rows = sorted(ranges.collect(), key=lambda r: r.dim)
    lo = F.array(*[F.lit(float(r.lo)) for r in rows])
    hi = F.array(*[F.lit(float(r.hi)) for r in rows])
    return lo, hi


def _scaled_codes(lo_arr, hi_arr, offset: float, lowest: float, highest: float, dtype: str):
    def code(x, i):
        lo = F.element_at(lo_arr, i + 1)
        hi = F.element_at(hi_arr, i + 1)
        step = (hi - lo) / F.lit(255.0)
        v = (x.cast("double") - lo) / step - F.lit(offset)
        clamped = F.greatest(F.lit(lowest), F.least(F.lit(highest), v))
        return F.when(step == 0, F.lit(lowest)).otherwise(clamped).cast("int").cast(dtype)
    return F.transform("embedding", code)


def _packed_sign_bits(offset: int, dtype: str):
    n_bytes = F.ceil(F.size("embedding") / F.lit(8.0)).cast("int")
    weights = F.array(*[F.lit(1 << (7 - b)) for b in range(8)])  # bit value by position in a byte

    def byte(j):
        bits = F.aggregate(
            F.sequence(F.lit(0), F.lit(7)), F.lit(0),
            lambda acc, b: acc + F.when(
                F.coalesce(F.try_element_at("embedding", j * 8 + b + 1) > 0, F.lit(False)),
                F.element_at(weights, b + 1)).otherwise(F.lit(0)))
        return (bits - F.lit(offset)).cast(dtype)
    return F.transform(F.sequence(F.lit(0), n_bytes - 1), byte)


def quantize(vectors: DataFrame, precision: str = "int8",
             ranges: DataFrame | None = None) -> DataFrame:
    """(num, codes) for every distinct vector.

    ``int8``/``uint8``: trunc((x - lo) / step) with step = (hi - lo) / 255, shifted by -128
    for int8 and clamped to the code range; a constant dimension gets the lowest code.
    ``ubinary``: sign bits (x > 0) packed eight per byte, first dimension in the highest
    bit; ``binary`` stores each byte minus 128.  ``float32`` returns the vectors.
    """
    rows = distinct_vectors(vectors)
    if precision == "float32":
        return rows.select("num", F.col("embedding").alias("codes"))
    if precision in ("ubinary", "binary"):
        offset, dtype = (0, "smallint") if precision == "ubinary" else (128, "tinyint")
        return rows.select("num", _packed_sign_bits(offset, dtype).alias("codes"))
    if precision not in ("int8", "uint8"):
        raise ValueError(f"unknown precision {precision!r}; expected one of {PRECISIONS}")
    lo, hi = _ranges_literal(ranges if ranges is not None else dimension_ranges(rows))
    if precision == "int8":
        codes = _scaled_codes(lo, hi, 128.0, -128.0, 127.0, "tinyint")
    else:
        codes = _scaled_codes(lo, hi, 0.0, 0.0, 255.0, "smallint")
    return rows.select("num", codes.alias("codes"))


def quantize_to_store(vectors: DataFrame, path: str, precision: str = "int8") -> DataFrame:
    """Write the codes to ``path/codes`` and the ranges used to ``path/ranges``."""
    spark = vectors.sparkSession
    ranges = dimension_ranges(distinct_vectors(vectors)).orderBy("dim")
    ranges.coalesce(1).write.mode("overwrite").parquet(f"{path}/ranges")
    saved = spark.read.parquet(f"{path}/ranges")
    codes = quantize(vectors, precision, saved)
    (codes.repartitionByRange("num").sortWithinPartitions("num")
          .write.mode("overwrite").parquet(f"{path}/codes"))
    return spark.read.parquet(f"{path}/codes")


# DuckDB SQL stating the codes over a view ``post_vectors``.
_RANGES_SQL = """
WITH v AS (SELECT DISTINCT ON (num) num, embedding FROM post_vectors WHERE embedding IS NOT NULL),
e AS (SELECT num, generate_subscripts(embedding, 1) AS d, unnest(embedding) AS x FROM v),
r AS (SELECT d, min(CAST(x AS DOUBLE)) AS lo, max(CAST(x AS DOUBLE)) AS hi FROM e GROUP BY d)
"""

QUANTIZE_INT8_SQL = _RANGES_SQL + """
SELECT num, list(CAST(CASE WHEN hi = lo THEN -128
  ELSE trunc(greatest(-128, least(127, (CAST(x AS DOUBLE) - lo) / ((hi - lo) / 255) - 128))) END
  AS TINYINT) ORDER BY e.d) AS codes
FROM e JOIN r USING (d) GROUP BY num
"""

QUANTIZE_UINT8_SQL = _RANGES_SQL + """
SELECT num, list(CAST(CASE WHEN hi = lo THEN 0
  ELSE trunc(greatest(0, least(255, (CAST(x AS DOUBLE) - lo) / ((hi - lo) / 255)))) END
  AS SMALLINT) ORDER BY e.d) AS codes
FROM e JOIN r USING (d) GROUP BY num
"""

_BITS_SQL = """
WITH v AS (SELECT DISTINCT ON (num) num, embedding FROM post_vectors WHERE embedding IS NOT NULL),
e AS (SELECT num, generate_subscripts(embedding, 1) - 1 AS d, unnest(embedding) AS x FROM v),
b AS (SELECT num, d // 8 AS j, sum(CASE WHEN x > 0 THEN 1 << (7 - d % 8) ELSE 0 END) AS byte
      FROM e GROUP BY num, j)
"""

QUANTIZE_UBINARY_SQL = _BITS_SQL + """
SELECT num, list(CAST(byte AS SMALLINT) ORDER BY j) AS codes FROM b GROUP BY num
"""

QUANTIZE_BINARY_SQL = _BITS_SQL + """
SELECT num, list(CAST(byte - 128 AS TINYINT) ORDER BY j) AS codes FROM b GROUP BY num
"""

STORE_VECTORS_SQL = "SELECT DISTINCT ON (num) num, embedding FROM post_vectors"
