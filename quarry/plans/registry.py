"""Jobs over the course registry: students, courses and enrollments.

Validation (orphans, unparseable numbers), lookup joins, per-course winners,
counters, date and NULL handling, and the text demonstrations of the
tutorial applied to the registry tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalars import (
    bind_schema,
    fill_nulls,
    format_records,
    null_flags,
    parse_int32,
    shift_date,
    stamp_rows,
)
from quarry.operators import relational as R
from quarry.session import materialize, scratch_path
from quarry.sources.tables import read_named

# Marker written into missing text values by the fill demonstration.
FILL_MARKER = "no_null_value"
# Topics whose courses form the shared lookup of enrollments_in_topics.
LOOKUP_TOPICS = ["Databases", "Distributed Systems", "Data Profiling"]
# Course codes counted by listed_course_counters.
COUNTED_COURSES = ["INF-1001", "INF-9000", "XYZ-0000"]
# The big first-year lecture.
HOT_COURSE = "INF-1001"
# Text appended to every student name by the greeting demonstration.
GREETING = "%s says hello"


def students(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "students")


def courses(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "courses")


def enrollments(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "enrollments")


# ---------------------------------------------------------------- dates and NULLs


def date_null_demo(spark: SparkSession, folder: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Stamp each course with the clock and an all-NULL text column, fill the
    NULLs, move the date a week on and flag NULLs (always false after the fill)."""
    stamped = stamp_rows(courses(spark, folder).select("id"), as_of)
    stamped = null_flags(stamped, [], add_null={"nulls": "string"})
    filled = fill_nulls(stamped, FILL_MARKER, ["date_today", "stamp_now", "nulls"])
    return filled.select(
        "id",
        shift_date(F.col("date_today"), 7).alias("date_next_week"),
        F.col("nulls").alias("no_nulls"),
        F.col("nulls").isNull().alias("is_null"),
    )


DATE_NULL_DEMO_SQL = """
SELECT id, CAST(current_date + INTERVAL 7 DAY AS DATE) AS date_next_week,
       'no_null_value' AS no_nulls, false AS is_null FROM courses
"""


def enrollment_stamp(spark: SparkSession, folder: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Every enrollment with the load date and load time (``as_of`` or now)."""
    return stamp_rows(enrollments(spark, folder), as_of, date_col="load_date", ts_col="load_ts")


def enrollment_week_later(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar date one week after each enrollment was made."""
    e = enrollments(spark, folder)
    return e.select("student_id", "course_id", "enrolled_at",
                    shift_date(F.col("enrolled_at"), 7).alias("due_date"))


ENROLLMENT_WEEK_LATER_SQL = """
SELECT student_id, course_id, enrolled_at, CAST(CAST(enrolled_at AS DATE) + INTERVAL 7 DAY AS DATE) AS due_date
FROM enrollments
"""


def enrollment_credit_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing credits replaced by the marker; the timestamp column is text-free
    and therefore untouched."""
    return fill_nulls(enrollments(spark, folder), FILL_MARKER, ["credits", "enrolled_at"])


ENROLLMENT_CREDIT_FILL_SQL = """
SELECT student_id, course_id, coalesce(credits, 'no_null_value') AS credits, enrolled_at FROM enrollments
"""


def student_null_flags(spark: SparkSession, folder: str) -> DataFrame:
    """A typed all-NULL column and a NULL flag per student column."""
    s = null_flags(students(spark, folder), ["name", "semester", "supervisor"], add_null={"note": "string"})
    return s.select("id", "note", "name_is_null", "semester_is_null", "supervisor_is_null")


STUDENT_NULL_FLAGS_SQL = """
SELECT id, CAST(NULL AS VARCHAR) AS note, name IS NULL AS name_is_null,
       semester IS NULL AS semester_is_null, supervisor IS NULL AS supervisor_is_null FROM students
"""


def student_greetings(spark: SparkSession, folder: str) -> DataFrame:
    """"<name> says hello" for every student; a NULL name reads "null"."""
    return format_records(students(spark, folder), GREETING, ["name"], "greeting").select("id", "greeting")


STUDENT_GREETINGS_SQL = """
SELECT id, coalesce(name, 'null') || ' says hello' AS greeting FROM students
"""


def first_rows_sample(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """At most ``n`` enrollment rows, any ones."""
    return R.first_rows(enrollments(spark, folder), n)


# ---------------------------------------------------------------- typed views


STUDENT_TEXT_SCHEMA = [("ID", "string"), ("Name", "string"), ("Semester", "string"), ("Supervisor", "string")]


def senior_student_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Students beyond their third semester: hashed name and supervisor."""
    s = bind_schema(students(spark, folder), STUDENT_TEXT_SCHEMA)
    out = R.filter_and_hash(s, "Semester", 3, "Name", ["Supervisor"], out_col="hashed_name")
    return out.select("hashed_name", F.col("Supervisor").alias("supervisor"))


def student_schema_bind(
    spark: SparkSession, folder: str, quarantine_path: str | None = None
) -> DataFrame:
    """The student registry bound by position to a typed schema.

    Semesters that are present but not 32-bit integers are written with the
    student id and raw text to ``quarantine_path`` (parquet; a fresh folder
    under the checkpoint root by default) and read as NULL.
    """
    raw = students(spark, folder)
    typed_semester = parse_int32(F.col("semester"))
    bad = raw.where(F.col("semester").isNotNull() & typed_semester.isNull()).select(
        "id", F.col("semester").alias("raw_semester")
    )
    bad.write.mode("errorifexists").parquet(quarantine_path or scratch_path(spark, "student-semester-quarantine"))
    bound = bind_schema(raw.withColumn("semester", typed_semester),
                        [("id", "string"), ("name", "string"), ("semester", "int"), ("supervisor", "string")])
    return bound


# ---------------------------------------------------------------- validation and lookups


def enrollment_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment rows whose student or course is unknown, with the reason.

    Both registries are reduced to distinct ids first, so the left joins can
    never duplicate an enrollment; the student side shares its partitioning
    with the join, and the small course list is broadcast by size. The course
    join needs no NULL split: it runs as a broadcast or, beyond the size
    threshold, as a skew-split join under adaptive execution.
    """
    e = enrollments(spark, folder)
    s = students(spark, folder).select(F.col("id").alias("__sid")).distinct()
    c = courses(spark, folder).select(F.col("id").alias("__cid")).distinct()
    # Rows without a student id cannot match; joining only the others keeps
    # every NULL key out of one shuffle partition.
    with_student = e.where(F.col("student_id").isNotNull()).join(s, F.col("student_id") == F.col("__sid"), "left")
    no_student = e.where(F.col("student_id").isNull()).withColumn("__sid", F.lit(None).cast("string"))
    j = with_student.unionByName(no_student).join(c, F.col("course_id") == F.col("__cid"), "left")
    ms, mc = F.col("__sid").isNull(), F.col("__cid").isNull()
    reason = F.when(ms & mc, "both").when(ms, "student").when(mc, "course")
    return j.select("student_id", "course_id", "credits", "enrolled_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


ENROLLMENT_ORPHANS_SQL = """
SELECT e.student_id, e.course_id, e.credits, e.enrolled_at,
  CASE WHEN s.id IS NULL AND c.id IS NULL THEN 'both' WHEN s.id IS NULL THEN 'student' ELSE 'course' END AS reason
FROM enrollments e
LEFT JOIN (SELECT DISTINCT id FROM students) s ON e.student_id = s.id
LEFT JOIN (SELECT DISTINCT id FROM courses) c ON e.course_id = c.id
WHERE s.id IS NULL OR c.id IS NULL
"""


def enrollments_in_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollments in courses whose topic is exactly one of the listed topics."""
    lookup = R.filter_in(courses(spark, folder), "topic", LOOKUP_TOPICS).select("id")
    return R.broadcast_semi(enrollments(spark, folder), lookup, "course_id", lookup_col="id")


ENROLLMENTS_IN_TOPICS_SQL = """
SELECT * FROM enrollments WHERE course_id IN (
  SELECT id FROM courses WHERE topic IN ('Databases', 'Distributed Systems', 'Data Profiling'))
"""


def students_without_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """Students whose id appears in no enrollment.

    The enrollment side is reduced to its distinct student ids before the
    anti join, so partial aggregation shrinks the big table map-side.
    """
    enrolled = enrollments(spark, folder).select("student_id").where(F.col("student_id").isNotNull())
    return R.broadcast_anti(students(spark, folder), enrolled, "id", lookup_col="student_id").select("id", "name")


STUDENTS_WITHOUT_ENROLLMENTS_SQL = """
SELECT id, name FROM students s
WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = s.id)
"""


def course_top_credit_student(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact course id, the largest parseable credits and a student holding them."""
    e = enrollments(spark, folder).withColumn("credits", parse_int32(F.col("credits")))
    return R.top_per_group(e, "course_id", "credits", ["student_id"]).select("course_id", "student_id", "credits")


COURSE_TOP_CREDIT_STUDENT_SQL = """
SELECT course_id, student_id, credits FROM (
  SELECT course_id, student_id, credits, row_number() OVER (
    PARTITION BY course_id ORDER BY credits DESC NULLS LAST, student_id DESC NULLS LAST) AS rn
  FROM (SELECT course_id, student_id,
     CASE WHEN regexp_matches(regexp_replace(credits, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
          THEN TRY_CAST(regexp_replace(credits, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS credits
   FROM enrollments)) WHERE rn = 1
"""


def longest_title_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact topic value, a longest course title and its length."""
    return R.longest_per_group(courses(spark, folder), "topic", "title", "title_length")


LONGEST_TITLE_PER_TOPIC_SQL = """
SELECT topic, title, CAST(length(title) AS INTEGER) AS title_length FROM (
  SELECT topic, title, row_number() OVER (PARTITION BY topic ORDER BY length(title) DESC, title DESC) AS rn
  FROM courses WHERE title IS NOT NULL) WHERE rn = 1
"""


def listed_course_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment rows per listed course code, all counters in one scan."""
    return R.count_matches(enrollments(spark, folder), "course_id", COUNTED_COURSES, "course_id", "enrollment_count")


LISTED_COURSE_COUNTERS_SQL = """
SELECT c.course_id, CAST(count(e.course_id) AS BIGINT) AS enrollment_count
FROM (VALUES ('INF-1001'), ('INF-9000'), ('XYZ-0000')) c(course_id)
LEFT JOIN enrollments e ON e.course_id = c.course_id GROUP BY c.course_id
"""


def hot_course_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """Through SQL over the view ``enrollment``: the big lecture's enrollments."""
    sql = f"SELECT * FROM enrollment WHERE course_id = '{HOT_COURSE}'"
    return R.sql_over_views(spark, sql, {"enrollment": enrollments(spark, folder)})


HOT_COURSE_ENROLLMENTS_SQL = "SELECT * FROM enrollments WHERE course_id = 'INF-1001'"


def course_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """All ordered pairs of course rows with different ids."""
    return R.pair_others(courses(spark, folder), "id")


COURSE_PAIRS_SQL = """
SELECT l.id AS left_id, r.id AS right_id FROM courses l JOIN courses r ON l.id <> r.id
"""


def student_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Each student's courses with title, teacher, the most credits given and
    the first enrollment. Enrollments are reduced to one row per student and
    course before they meet the registry and the catalogue."""
    taken = (
        enrollments(spark, folder).where("student_id IS NOT NULL AND course_id IS NOT NULL")
        .groupBy("student_id", "course_id")
        .agg(F.max(parse_int32(F.col("credits"))).alias("credits"), F.min("enrolled_at").alias("first_enrolled"))
    )
    people = students(spark, folder).groupBy(F.col("id").alias("student_id")).agg(F.max("name").alias("name"))
    catalogue = courses(spark, folder).groupBy(F.col("id").alias("course_id")).agg(F.max(F.struct("title", "teacher")).alias("course"))
    return taken.join(catalogue, "course_id").join(people, "student_id").select(
        "student_id", "course_id", "name", "course.title", "course.teacher", "credits", "first_enrolled"
    )


STUDENT_TRANSCRIPTS_SQL = r"""
WITH taken AS (
  SELECT student_id, course_id, min(enrolled_at) AS first_enrolled,
    max(CASE WHEN regexp_full_match(trim(credits), '[+-]?[0-9]+') THEN TRY_CAST(trim(credits) AS INTEGER) END) AS credits
  FROM enrollments GROUP BY student_id, course_id)
SELECT student_id, course_id, s.name, c.title, c.teacher, credits, first_enrolled
FROM taken JOIN students s ON s.id = student_id JOIN courses c ON c.id = course_id
"""


def _registry_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_named(spark, folder, name) for name in names}


def courses_taken_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of courses that the same students take, with their lift: how many
    times more students take both than if they chose independently.

    A student's courses meet only each other, so the pairs grow with the few
    courses that one student takes, not with the students of a large course.
    """
    taken = read_named(spark, folder, "enrollments").select("student_id", "course_id").dropna().distinct()
    taken = materialize(taken, "taken")
    students = taken.select("student_id").distinct().agg(F.count(F.lit(1)).alias("n_all"))
    sizes = taken.groupBy("course_id").agg(F.count(F.lit(1)).alias("n"))
    chosen = taken.groupBy("student_id").agg(F.array_sort(F.collect_list("course_id")).alias("courses"))
    pairs = (
        chosen.select("courses", F.posexplode("courses").alias("at", "course_a"))
        .select("course_a", F.explode(F.expr("slice(courses, at + 2, size(courses))")).alias("course_b"))
        .groupBy("course_a", "course_b").agg(F.count(F.lit(1)).alias("students_both"))
    )
    of = lambda side: sizes.select(F.col("course_id").alias(f"course_{side}"), F.col("n").alias(f"students_{side}"))
    # ``students`` is one row.
    found = pairs.join(of("a"), "course_a").join(of("b"), "course_b").crossJoin(students)
    lift = F.col("students_both") * F.col("n_all").cast("double") / (F.col("students_a") * F.col("students_b"))
    return found.select("course_a", "course_b", "students_a", "students_b", "students_both", lift.alias("lift"))


COURSES_TAKEN_TOGETHER_SQL = """
WITH taken AS (SELECT DISTINCT student_id, course_id FROM enrollments WHERE student_id IS NOT NULL AND course_id IS NOT NULL),
sizes AS (SELECT course_id, count(*) AS n FROM taken GROUP BY course_id)
SELECT a.course_id AS course_a, b.course_id AS course_b, any_value(sa.n) AS students_a, any_value(sb.n) AS students_b,
  count(*) AS students_both, count(*) * (SELECT count(DISTINCT student_id) FROM taken)::DOUBLE / (any_value(sa.n) * any_value(sb.n)) AS lift
FROM taken a JOIN taken b ON a.student_id = b.student_id AND a.course_id < b.course_id
JOIN sizes sa ON sa.course_id = a.course_id JOIN sizes sb ON sb.course_id = b.course_id
GROUP BY a.course_id, b.course_id
"""


LIVE_COURSE_ENROLLMENTS_SQL = """
SELECT course_id, CAST(date_trunc('month', enrolled_at) AS DATE) AS month, count(*) AS enrollments, count(DISTINCT student_id) AS students
FROM (SELECT DISTINCT student_id, course_id, credits, enrolled_at FROM enrollments WHERE course_id IS NOT NULL) GROUP BY ALL
"""
