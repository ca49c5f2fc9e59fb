"""Queries for ingesting posts from CSV, validating them and exporting them to files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodtide.operators import csv_lines, quality
from moodtide.plans import ingestion, labelling, reporting
from moodtide.queries import sql
from moodtide.queries.inputs import export_csv, read_lemmatizer
from moodtide.scaling.workspace import new_scratch_path
from moodtide.sources.csv import read_csv
from moodtide.sources.schemas import POST_COLUMNS
from moodtide.sources.tables import read_table, table_path


def enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the labelling job on a CSV export of the posts, adding lemmas, sentiment and content type."""
    posts_path = export_csv(read_table(spark, data_dir, "posts"))
    return labelling.enrich(
        spark,
        posts_path,
        new_scratch_path(spark, "labelled"),
        read_lemmatizer(spark, data_dir),
    )


ENRICH_POSTS_SQL = f"SELECT * FROM {sql.with_lemmas_and_labels('posts')}"


def publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the labelling job and publish its output without the ID, author and flag columns."""
    labelled_path = new_scratch_path(spark, "labelled")
    labelling.enrich(
        spark,
        table_path(data_dir, "posts"),
        labelled_path,
        read_lemmatizer(spark, data_dir),
    )
    return labelling.publish(spark, labelled_path, new_scratch_path(spark, "published"))


PUBLISH_POSTS_SQL = f"SELECT * EXCLUDE (post_id, user_name, flag) FROM {sql.with_lemmas_and_labels('posts')}"


def polarity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write post counts per source polarity label to a tab-separated file and return them."""
    return reporting.write_polarity_counts(
        read_table(spark, data_dir, "posts"), new_scratch_path(spark, "polarity")
    )


POLARITY_COUNTS_SQL = """
SELECT target, count(post_id) AS n_posts
FROM (VALUES (0), (2), (4)) polarities(target) LEFT JOIN posts USING (target) GROUP BY target"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a CSV export of the posts using its header and schema inference, as for files with an unknown schema."""
    return read_csv(spark, export_csv(read_table(spark, data_dir, "posts")))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write long multiline documents to CSV and read them back unchanged."""
    documents = read_table(spark, data_dir, "documents")
    return read_csv(spark, export_csv(documents), documents.schema)


CSV_ROUND_TRIP_SQL = "SELECT doc_id, text, lang, source, n_chars FROM documents"


def validate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts with missing text, an unparseable date, an invalid or conflicting polarity, or a duplicate ID."""
    return quality.validate_posts(read_table(spark, data_dir, "posts"))


VALIDATE_POSTS_SQL = f"""
WITH marked AS (
    SELECT *, count(*) OVER same_id AS n_copies, count(DISTINCT target) OVER same_id AS n_targets
    FROM {sql.timed("posts")} WINDOW same_id AS (PARTITION BY post_id)),
counts AS (
    SELECT count(*) AS n_rows, count(*) FILTER (text IS NULL) AS null_text,
        count(*) FILTER (regexp_full_match(text, '[{sql.WHITESPACE_CHARS}]*')) AS blank_text,
        count(*) FILTER (filtered_text IS NULL) AS null_filtered_text,
        count(*) FILTER (regexp_full_match(filtered_text, '[{sql.WHITESPACE_CHARS}]*')) AS blank_filtered_text,
        count(*) FILTER (day IS NULL) AS unreadable_date,
        count(*) FILTER (target IS NULL OR target NOT IN (0, 2, 4)) AS bad_target,
        count(*) FILTER (n_copies > 1) AS repeated_id, count(*) FILTER (n_targets > 1) AS conflicting_target
    FROM marked)
SELECT check_name, n_failed, n_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME check_name VALUE n_failed)"""


def _parse_integer_sql(value: str, integer_type: str) -> str:
    return f"CASE WHEN regexp_full_match({value}, '-?[0-9]+') THEN try_cast({value} AS {integer_type}) END"


_CSV_RECORD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 7) + "$"
_QUOTED_FIELDS = ", ".join(
    f"regexp_extract(record, '{_CSV_RECORD_PATTERN}', {group})" for group in range(1, 8)
)
PARSED_LINES_SQL = rf"""(
WITH records AS (SELECT *, regexp_replace(line, '\r$', '') AS record FROM post_lines WHERE line_no <> 1),
split AS (
    SELECT *, CASE WHEN regexp_matches(record, '{_CSV_RECORD_PATTERN}') THEN [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN [{_QUOTED_FIELDS}]] END AS fields
    FROM records),
judged AS (
    SELECT *, CASE WHEN fields IS NULL THEN 'malformed'
        WHEN {_parse_integer_sql("fields[2]", "BIGINT")} IS NULL THEN 'bad_number'
        WHEN fields[1] IS NOT NULL AND {_parse_integer_sql("fields[1]", "INT")} IS NULL THEN 'bad_number' ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN fields END AS good
    FROM split)
SELECT line_id, file_name, fields, status, good[2]::BIGINT AS post_id, good[1]::INT AS target, good[3] AS date_text,
    good[4] AS flag, good[5] AS user_name, good[6] AS text, good[7] AS filtered_text
FROM judged)"""


def ingest_post_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV lines and return each as a typed post or with the reason it was quarantined."""
    output_dir = new_scratch_path(spark, "ingested")
    lines = read_table(spark, data_dir, "post_lines")
    posts, quarantined = ingestion.ingest(
        lines, f"{output_dir}/posts", f"{output_dir}/quarantine"
    )
    all_records = posts.withColumn("status", lit(csv_lines.OK)).unionByName(
        quarantined, allowMissingColumns=True
    )
    return all_records.select("line_id", "status", *POST_COLUMNS)


INGEST_POST_CSV_SQL = f"SELECT * EXCLUDE (file_name, fields) FROM {PARSED_LINES_SQL}"


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity, line counts by parse status and the date range for each input file."""
    return csv_lines.audit_files(read_table(spark, data_dir, "post_lines"))


CSV_FILE_AUDIT_SQL = rf"""
SELECT file_name,
    bool_or(line_no = 1 AND regexp_full_match(line, '\x{{FEFF}}?target,id,date,flag,user,text,filtered_text\r?'))
        AS header_ok,
    count(status) AS n_lines, count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'malformed') AS n_malformed, count(*) FILTER (status = 'bad_number') AS n_bad_number,
    min(day) AS first_day, max(day) AS last_day
FROM post_lines LEFT JOIN {sql.timed(PARSED_LINES_SQL)} USING (line_id, file_name) GROUP BY file_name"""


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input file to detect drift from the declared schema."""
    return csv_lines.infer_column_types(read_table(spark, data_dir, "post_lines"))


INFER_CSV_TYPES_SQL = rf"""
SELECT file_name, column_no, CASE WHEN count(value) = 0 THEN 'string'
    WHEN count(value) = count({_parse_integer_sql("value", "INT")}) THEN 'int'
    WHEN count(value) = count({_parse_integer_sql("value", "BIGINT")}) THEN 'bigint'
    WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'double'
    ELSE 'string' END AS inferred_type, count(value) AS n_values
FROM (SELECT *, unnest(fields) AS value, generate_subscripts(fields, 1)::INT AS column_no FROM {PARSED_LINES_SQL})
GROUP BY file_name, column_no"""
