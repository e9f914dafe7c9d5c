"""CSV seeds: headed CSV extracts loaded under declared types.

The parser runs on the executors, one split per file block; nothing passes
through the driver. ``FAILFAST`` makes a field that does not parse under its
declared type fail the job instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from martwright.sources.catalog import materialize_table
from martwright.sources.tables import RETAIL_SCHEMAS


# Read in place of a quoted empty string, so that it stays distinct from an
# unquoted empty field (NULL); turned back into '' after parsing.
_QUOTED_EMPTY = "\ue000"


def load_seed(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Load a headed CSV file (or folder of them) as a typed table.

    Text may be double-quoted with inner quotes doubled; an empty unquoted
    field is NULL while a quoted empty string stays empty; blanks and case
    are kept as written. A header that names other columns than the schema, or
    in another order, makes the load fail. LF and CRLF line ends are both accepted. Without a
    schema the types are inferred, which costs an extra pass over the data.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", "").option("emptyValue", _QUOTED_EMPTY))
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    df = reader.csv(path)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) if c in text
                       else F.col(c) for c in df.columns])


def load_retail_seeds(spark: SparkSession, paths: dict[str, str], database: str | None = None,
                      location_root: str | None = None) -> dict[str, DataFrame]:
    """Load the three retail extracts and store each as a typed table.

    ``paths`` maps ``raw_customers``, ``raw_orders`` and ``raw_payments`` to
    CSV locations. Returns the stored tables by name.
    """
    out = {}
    for name in ("raw_customers", "raw_orders", "raw_payments"):
        df = load_seed(spark, paths[name], RETAIL_SCHEMAS[name])
        table = f"{database}.{name}" if database else name
        out[name] = materialize_table(df, table, location_root)
    return out
