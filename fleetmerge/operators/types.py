"""Type inference for merged columns, and typed reads of stored text.

A column's type is decided over its non-null values in the whole merged section: ``bigint`` when
every value is an optional sign and decimal digits that fit 64 bits, else ``double`` when every
value is a decimal or exponent number and no integer is too long for 64 bits, else ``boolean`` when every value is a true/false word,
else ``string`` (also for a column without values). Values are stored as text, so typing
never loses a digit. Each file's columns are summed up as a few bits when it is parsed, and a merged
column's type follows from the bits of its files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .charts import NUMBER_PATTERN

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Spellings read as booleans.
BOOLEAN_WORDS = ["True", "TRUE", "true", "False", "FALSE", "false"]


# What the values of a column have among them; a column's traits are those of its files together.
HAS_VALUE, NO_INTEGER, TOO_LONG, NO_NUMBER, NO_BOOLEAN = 1, 2, 4, 8, 16


def value_traits(v: Column) -> Column:
    """The traits of one stored text, as bits; none for null."""
    integer, fits = v.rlike(INTEGER_PATTERN), v.try_cast("long").isNotNull()
    bits = [
        F.when(integer & fits, 0).otherwise(NO_INTEGER),
        F.when(integer & ~fits, TOO_LONG).otherwise(0),
        F.when(v.rlike(NUMBER_PATTERN), 0).otherwise(NO_NUMBER),
        F.when(v.isin(BOOLEAN_WORDS), 0).otherwise(NO_BOOLEAN),
    ]
    return F.when(v.isNull(), 0).otherwise(sum(bits, F.lit(HAS_VALUE)))


def column_traits(records: Column, names: Column) -> Column:
    """The traits of every column of one file, in the order of ``names``."""
    return F.transform(names, lambda _n, i: F.aggregate(records, F.lit(0), lambda seen, record: seen.bitwiseOR(value_traits(F.get(record, i)))))


def type_of(traits: Column) -> Column:
    none = lambda bit: traits.bitwiseAND(F.lit(bit)) == 0
    return (
        F.when(none(HAS_VALUE), F.lit("string"))
        .when(none(NO_INTEGER), F.lit("bigint"))
        .when(none(NO_NUMBER) & none(TOO_LONG), F.lit("double"))
        .when(none(NO_BOOLEAN), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def infer_types(files: DataFrame, layout: DataFrame) -> DataFrame:
    """``instance, section, col_no, column_name, type`` for every merged column.

    ``files`` has each readable file's ``names`` and ``traits``, so no stored value is read again when
    other files join a section. ``layout`` has the place of each column.
    """
    each = files.select("instance", "section", F.explode(F.arrays_zip("names", "traits")).alias("c")).select("instance", "section", F.col("c.names").alias("column_name"), "c.traits")
    joined = each.groupBy("instance", "section", "column_name").agg(F.bit_or("traits").alias("traits"))
    return layout.join(joined, ["instance", "section", "column_name"]).select("instance", "section", F.col("col_no").cast("int").alias("col_no"), "column_name", type_of(F.col("traits")).alias("type"))


def typed_values(df: DataFrame, value: str = "value", type_col: str = "type") -> DataFrame:
    """Add ``value_long``, ``value_double`` and ``value_bool`` parsed by the column's type."""
    v = F.col(value)
    t = F.col(type_col)
    return (
        df.withColumn("value_long", F.when(t == "bigint", v.try_cast("long")))
        .withColumn("value_double", F.when(t == "double", v.try_cast("double")))
        .withColumn("value_bool", F.when(t == "boolean", F.lower(v) == "true"))
    )
