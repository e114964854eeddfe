import pytest
from pyspark.errors import SparkRuntimeException

from dimforge.operators import checks
from dimforge.specs import CUSTOMER, FACT_RENTAL, FILM, ColumnSpec, TableSpec


def rows(df):
    return {tuple(r) for r in df.collect()}


def customers(spark):
    # Made-up customers: a NULL name, a repeated key, a NULL key, and emails
    # over 100 characters with and without trailing spaces.
    data = [(1, "A B", "a@x.example"), (2, None, "b@x.example"), (3, "C D", "c@x.example"),
            (3, "C D", "c2@x.example"), (None, "E F", "e@x.example"),
            (4, "G H", "g" * 101), (5, "I J", "i" * 100 + "   "), (6, "Ḱ L", "k@x")]
    return spark.createDataFrame(data, "sk_customer bigint, name string, email string")


def test_not_null_and_length(spark):
    df = customers(spark)
    assert rows(checks.check_not_null({"customer": (df, checks.required_columns(df, CUSTOMER))})) \
        == {("customer", "name", 1), ("customer", "sk_customer", 1)}
    assert rows(checks.check_length({"customer": (df, checks.length_limits(df, CUSTOMER))})) == {
        ("customer", "email", 1, 101)}


def test_primary_key_with_and_without_stored_rows(spark):
    df = customers(spark)
    assert rows(checks.check_primary_key({"customer": (df, "sk_customer")})) == {
        ("customer", "3", 2), ("customer", None, 1)}
    stored = spark.createDataFrame([(1, "A B", "a@x.example")], df.schema)
    assert rows(checks.check_primary_key({"customer": (df, "sk_customer")},
                                         {"customer": stored})) == {
        ("customer", "3", 2), ("customer", None, 1), ("customer", "1", 1)}


def test_foreign_keys_ignore_nulls(spark):
    fact = spark.createDataFrame([(1, 10), (2, 10), (None, 10), (2, 11)], "sk_customer bigint, x int")
    dim = spark.createDataFrame([(1,)], "sk_customer bigint")
    assert rows(checks.check_foreign_keys(fact, {"sk_customer": (dim, "sk_customer")})) == {
        ("sk_customer", "2", 2)}


def test_table_summary_counts_each_bad_row_once(spark):
    df = customers(spark)
    s = checks.table_check_summary(df, CUSTOMER).first()
    # NULL name, both rows of key 3, the NULL key, the long email
    assert (s.rows_built, s.bad_rows, s.clash_rows) == (8, 5, 0)
    stored = spark.createDataFrame([(1, "A B", "a@x.example")], df.schema)
    s = checks.table_check_summary(df, CUSTOMER, stored).first()
    assert (s.bad_rows, s.clash_rows) == (6, 1)


def test_fact_summary_with_references(spark):
    import datetime as dt
    d = dt.date(2021, 1, 1)
    fact = spark.createDataFrame([(1, d, 1, 1, 1, 1), (9, d, 1, 1, 1, 2), (1, d, 1, 1, 1, None)],
                                 FACT_RENTAL.ddl().replace(" NOT NULL", ""))
    one = spark.createDataFrame([(1,)], "k bigint")
    days = spark.createDataFrame([(d,)], "k date")
    refs = {"sk_customer": (one, "k"), "sk_date": (days, "k"), "sk_store": (one, "k"),
            "sk_film": (one, "k"), "sk_staff": (one, "k")}
    found = checks.check_foreign_keys(fact, refs)
    orphans = {r.column_name: found.where(found.column_name == r.column_name)
               for r in found.select("column_name").distinct().collect()}
    loose = checks.table_check_summary(fact, FACT_RENTAL, None, orphans, False).first()
    strict = checks.table_check_summary(fact, FACT_RENTAL, None, orphans, True).first()
    assert (loose.bad_rows, loose.orphan_rows) == (1, 1)
    assert (strict.bad_rows, strict.orphan_rows) == (2, 1)


def test_validate_tables(spark):
    df = customers(spark)
    films = spark.createDataFrame([(1, "PG", 90, 3, "English", 2006, "T" * 256)],
                                  "a bigint, b string, c int, d int, e string, f int, g string")
    got = rows(checks.validate_tables({"customer": (df, CUSTOMER), "film": (films, FILM)}))
    assert got == {("customer", "not_null", "sk_customer", 1), ("customer", "not_null", "name", 1),
                   ("customer", "length", "email", 1), ("customer", "primary_key", "sk_customer", 3),
                   ("film", "length", "g", 1)}


@pytest.mark.parametrize("value", ["'2021'", "'2021-03'", "'2021-03-04 junk'", "'2021-03-04T99:99'",
                                   "timestamp_ntz '2021-03-04 00:00:01'"])
def test_conform_refuses_what_is_not_exactly_a_date(spark, value):
    days = TableSpec("days", (ColumnSpec("day", "DATE"),))
    for good in ("'2021-03-04'", "timestamp_ntz '2021-03-04 00:00:00'", "CAST(NULL AS STRING)"):
        checks.conform(spark.sql(f"SELECT {good} AS d"), days).collect()
    with pytest.raises(SparkRuntimeException):
        checks.conform(spark.sql(f"SELECT {value} AS d"), days).collect()
