"""Tutorial jobs over the employee roster: number phrases, SQL over a view,
per-company winners, lookup filters, counters, sorts and text rendering.

Every function takes the session and the folder holding the tables
(``<folder>/<name>.parquet``) and returns a DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over views named like the
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalars import append_constants, format_records, stringify
from quarry.operators import relational as R
from quarry.sources.tables import generate_rows, read_named

# Text put in front of every number by the number-phrase demonstration.
NUMBER_PREFIX = "This is a number: "
# The shared read-only lookup list of the broadcast demonstration.
LOOKUP_NAMES = ["Berget", "Bianka", "Cally"]
# Companies counted by the accumulator demonstration.
COUNTED_COMPANIES = ["Apple", "Microsoft"]
# Constants appended to each number by the tuple demonstration.
TUPLE_CONSTANTS = {"label": "nonce", "pi": 3.1415, "flag": True}


def employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "employees")


def _distinct_ages(spark: SparkSession, folder: str) -> DataFrame:
    return employees(spark, folder).where(F.col("age").isNotNull()).select(F.col("age").alias("value")).distinct()


def number_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ages as "This is a number: <n>", keeping those holding a "1"."""
    phrases = _distinct_ages(spark, folder).select(
        F.concat(F.lit(NUMBER_PREFIX), F.col("value").cast("string")).alias("value")
    )
    return R.sort_rows(R.filter_contains(phrases, "value", "1"))


NUMBER_PHRASES_SQL = f"""
SELECT DISTINCT '{NUMBER_PREFIX}' || CAST(age AS VARCHAR) AS value
FROM employees WHERE age IS NOT NULL AND contains('{NUMBER_PREFIX}' || CAST(age AS VARCHAR), '1')
"""


def number_phrase_concat(spark: SparkSession, folder: str) -> DataFrame:
    """The kept number phrases reduced to one comma-separated string."""
    return R.concat_reduce(number_phrases(spark, folder), "value", sep=",", out="joined")


NUMBER_PHRASE_CONCAT_SQL = f"""
SELECT string_agg(value, ',' ORDER BY value) AS joined FROM ({NUMBER_PHRASES_SQL})
"""


def tuple_constants(spark: SparkSession, folder: str) -> DataFrame:
    """The ten smallest distinct ages, each widened with three literals."""
    ages = _distinct_ages(spark, folder)
    return append_constants(R.first_rows(ages, 10, order_by=[F.col("value").asc()]), TUPLE_CONSTANTS)


TUPLE_CONSTANTS_SQL = """
SELECT value, 'nonce' AS label, CAST(3.1415 AS DOUBLE) AS pi, true AS flag
FROM (SELECT DISTINCT age AS value FROM employees WHERE age IS NOT NULL) ORDER BY value LIMIT 10
"""


def integer_range(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive integers from 0 up to the largest employee age (a dense
    spine for gap filling). Only the maximum reaches the driver."""
    top = employees(spark, folder).agg(F.max("age").alias("m")).first()["m"]
    end = 0 if top is None else int(top) + 1
    return generate_rows(spark, 0, end, "id")


INTEGER_RANGE_SQL = """
SELECT CAST(i AS BIGINT) AS id FROM range(0, (SELECT coalesce(max(age) + 1, 0) FROM employees)) t(i)
"""


def senior_salary_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Through SQL over the view ``employee``: the ten best-paid employees
    older than 95 (NULL salaries last)."""
    sql = (
        "SELECT name, age, salary, company FROM employee WHERE Age > 95 "
        "ORDER BY salary DESC NULLS LAST, name ASC NULLS LAST, company ASC NULLS LAST LIMIT 10"
    )
    return R.sql_over_views(spark, sql, {"employee": employees(spark, folder)})


SENIOR_SALARY_TOP10_SQL = """
SELECT name, age, salary, company FROM employees WHERE age > 95
ORDER BY salary DESC NULLS LAST, name ASC NULLS LAST, company ASC NULLS LAST LIMIT 10
"""


def company_top_earners(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact company value, a best-paid employee, highest salary first."""
    best = R.top_per_group(employees(spark, folder), "company", "salary", ["name"])
    return best.orderBy(F.col("salary").desc_nulls_last())


COMPANY_TOP_EARNERS_SQL = """
SELECT company, name, salary FROM (
  SELECT company, name, salary, row_number() OVER (
    PARTITION BY company ORDER BY salary DESC NULLS LAST, name DESC NULLS LAST) AS rn
  FROM employees) WHERE rn = 1
"""


def _lookup(spark: SparkSession) -> DataFrame:
    return R.lookup_values(spark, LOOKUP_NAMES, "name")


def listed_names_in(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose name is in the shared lookup list (broadcast semi join)."""
    return R.broadcast_semi(employees(spark, folder), _lookup(spark), "name", broadcast=True)


LISTED_NAMES_IN_SQL = "SELECT * FROM employees WHERE name IN ('Berget', 'Bianka', 'Cally')"


def listed_names_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose name is not in the lookup list, NULL names included."""
    return R.broadcast_anti(employees(spark, folder), _lookup(spark), "name", broadcast=True)


LISTED_NAMES_NOT_IN_SQL = (
    "SELECT * FROM employees WHERE name IS NULL OR name NOT IN ('Berget', 'Bianka', 'Cally')"
)


def listed_name_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose name equals the lookup list's second entry."""
    return R.filter_equals(employees(spark, folder), "name", LOOKUP_NAMES[1])


LISTED_NAME_EQUALS_SQL = "SELECT * FROM employees WHERE name = 'Bianka'"


def company_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per listed company, all counters filled by one scan."""
    return R.count_matches(employees(spark, folder), "company", COUNTED_COMPANIES, "company", "employee_count")


COMPANY_COUNTERS_SQL = """
SELECT c.company, CAST(count(e.company) AS BIGINT) AS employee_count
FROM (VALUES ('Apple'), ('Microsoft')) c(company) LEFT JOIN employees e ON e.company = c.company
GROUP BY c.company
"""


def top_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows with the highest salaries overall (NULLs last)."""
    return R.top_k(employees(spark, folder), "salary", 10,
                   tie_break=[F.col("name").asc_nulls_last(), F.col("age").asc_nulls_last(),
                              F.col("company").asc_nulls_last()])


TOP_SALARIES_SQL = """
SELECT * FROM employees
ORDER BY salary DESC NULLS LAST, name ASC NULLS LAST, age ASC NULLS LAST, company ASC NULLS LAST LIMIT 10
"""


def employees_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee row numbered 1..n by salary, highest first, NULLs last."""
    return R.number_rows(employees(spark, folder), [F.col("salary").desc_nulls_last()], "pos")


def company_name_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact company value, all names joined by "," in ascending order."""
    return R.concat_reduce(employees(spark, folder), "name", sep=",", by=["company"], out="names")


COMPANY_NAME_LISTS_SQL = """
SELECT company, string_agg(name, ',' ORDER BY name) AS names FROM employees GROUP BY company
"""


def employee_stringify(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's age and salary rendered as text."""
    df = stringify(employees(spark, folder), ["age", "salary"], suffix="_text")
    return df.select("name", "age_text", "salary_text", "company")


def employee_frame_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("salary", T.DoubleType()),
            T.StructField("company", T.StringType()),
        ]
    )


def pet_display_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee row shown as an object of a custom type would be."""
    return format_records(employees(spark, folder), "Pet(name=%s, age=%s) is cute", ["name", "age"]).select("text")


PET_DISPLAY_TEXT_SQL = """
SELECT 'Pet(name=' || coalesce(name, 'null') || ', age=' || coalesce(CAST(age AS VARCHAR), 'null') || ') is cute' AS text
FROM employees
"""
