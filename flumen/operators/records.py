"""Person records ``<id> <name> <email>`` into fields, typed rows, documents and cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from flumen.functions.binary import utf8_bytes
from flumen.functions.records import field, has_three_fields, parse_int_id, record_fields

RECORD_FIELDS = ("id", "name", "email")


def split_records(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Fields 1-3 as ``id, name, email`` strings plus ``ok``.

    Lines with fewer than three fields get ``ok = false`` and null fields;
    extra fields are ignored.  Pure column expressions, no Python.
    """
    parts = record_fields(value_col)
    ok = has_three_fields(parts)
    return df.select(*keep,
                     *[F.when(ok, field(parts, i)).alias(name) for i, name in enumerate(RECORD_FIELDS)],
                     ok.alias("ok"))


def with_record_fields(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``id, name, email`` (text) and ``ok`` to every row, keeping all columns."""
    parts = record_fields(value_col)
    ok = has_three_fields(parts)
    return df.select("*",
                     *[F.when(ok, field(parts, i)).alias(f"_{name}") for i, name in enumerate(RECORD_FIELDS)],
                     ok.alias("_ok"))


def record_problem(value: Column, parts: Column) -> Column:
    """Why a record cannot be loaded as a typed row, or null when it can."""
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(~has_three_fields(parts), F.lit("too_few_fields"))
            .when(parse_int_id(field(parts, 0)).isNull(), F.lit("bad_id")))


def to_typed_rows(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = (),
                  fields: Column | None = None) -> DataFrame:
    """Rows ``(id INT, name, email)`` of well-formed records; malformed lines give no row.

    The id must be an optional sign and ASCII digits within 32-bit range
    (``'007'`` gives 7).  The well-formed test is a filter, so column pruning
    can never skip it.  ``fields`` are a record's fields where the caller has
    split it already.
    """
    parts = record_fields(value_col) if fields is None else fields
    typed = df.select(*keep,
                      parse_int_id(field(parts, 0)).alias("id"),
                      field(parts, 1).alias("name"),
                      field(parts, 2).alias("email"),
                      has_three_fields(parts).alias("_ok"))
    return typed.where(F.col("_ok") & F.col("id").isNotNull()).drop("_ok")


def typed_rows_and_problems(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Every row with typed ``id, name, email`` and ``reason`` (null when well-formed)."""
    parts = record_fields(value_col)
    value = F.col(value_col)
    return df.select("*",
                     parse_int_id(field(parts, 0)).alias("_id"),
                     field(parts, 1).alias("_name"),
                     field(parts, 2).alias("_email"),
                     record_problem(value, parts).alias("reason"))


def to_documents(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """A document ``struct<id, name, email>`` of literal strings and its JSON text.

    Values are escaped by the JSON writer, so quotes or braces in a name stay
    inside that value.
    """
    parts = record_fields(value_col)
    doc = F.struct(*[field(parts, i).alias(n) for i, n in enumerate(RECORD_FIELDS)])
    return (df.where(has_three_fields(parts))
            .select(*keep, doc.alias("doc"))
            .withColumn("json", F.to_json("doc")))


def cell(family: str, qualifier: str, value: Column) -> Column:
    return F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
                    utf8_bytes(value).alias("value"))


def person_cells(name: Column, email: Column) -> Column:
    """The two cells of a person: ``info:name`` then ``info:email``."""
    return F.array(cell("info", "name", name), cell("info", "email", email))


def to_cells(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """A wide-column write per record: row key the id bytes as written, cells name and email.

    Lines with fewer than three fields or an empty id give no row.
    """
    parts = record_fields(value_col)
    rid = field(parts, 0)
    return (df.where(has_three_fields(parts) & (rid != ""))
            .select(*keep, utf8_bytes(rid).alias("row_key"),
                    person_cells(field(parts, 1), field(parts, 2)).alias("cells")))


def to_cells_derived(df: DataFrame, domain: str, key_col: str = "key", value_col: str = "value",
                     keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Writes from key/value pairs: name cell the value, email cell ``value@domain``.

    Keys are used exactly as given (spaces and leading zeros kept); pairs with
    a null value give no write.
    """
    if not domain:
        raise ValueError("an email domain is required")
    value = F.col(value_col)
    return (df.where(value.isNotNull())
            .select(*keep, utf8_bytes(F.col(key_col)).alias("row_key"),
                    person_cells(value, F.concat(value, F.lit("@" + domain))).alias("cells")))
