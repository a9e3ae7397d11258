"""CSV uploads: schema inference, row validation and upserts into the stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillcast.jobs.uploads import LINE_KEY, ingest_uploads, merge_uploads
from tillcast.operators.uploads import infer_schema_and_roles
from tillcast.plans.tables import COMMON_CTES_SQL, InputTables
from tillcast.settings import STORE_DAY_KEYS
from tillcast.sources.scratch import create_scratch_folder

_PARSED_SQL = COMMON_CTES_SQL + r""", records AS (
    SELECT *, CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda field: trim(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ' ')) END AS fields
    FROM upload_lines
), headers AS (
    SELECT file_id, line_text AS header, fields AS names,
           list_position(list_transform(fields, lambda name: lower(name) LIKE '%store%'), true) AS store_at,
           list_position(list_transform(fields, lambda name: lower(name) LIKE '%date%'), true) AS date_at,
           list_position(list_transform(fields, lambda name: lower(name) LIKE '%sale%'), true) AS sales_at
    FROM records WHERE line_no = 1 AND fields IS NOT NULL
), parsed AS (
    SELECT file_id, line_no, CASE
        WHEN store_at + date_at + sales_at IS NULL THEN 'no_roles'
        WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
        WHEN NOT regexp_full_match(fields[store_at], '[0-9]{1,18}') THEN 'bad_store'
        WHEN NOT regexp_full_match(fields[date_at], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR fields[date_at] < '0001'
             OR try_cast(fields[date_at] AS DATE) IS NULL THEN 'bad_date'
        WHEN NOT regexp_full_match(fields[sales_at], '[0-9]{1,18}') THEN 'bad_sales'
        ELSE 'ok' END AS status,
        if(status = 'ok', fields[store_at], NULL)::BIGINT AS store_id,
        if(status = 'ok', fields[date_at], NULL)::DATE AS trade_date,
        if(status = 'ok', fields[sales_at], NULL)::BIGINT AS sales
    FROM records LEFT JOIN headers USING (file_id) WHERE line_no <> 1
)"""


def csv_schema_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's field types and flag its store, date and target fields."""
    return infer_schema_and_roles(InputTables(spark, data_dir).upload_lines)


UPLOAD_SCHEMAS_SQL = rf"""{_PARSED_SQL}, cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS field_position, nullif(unnest(fields), '') AS value
    FROM records JOIN headers USING (file_id)
    WHERE line_no <> 1 AND line_text <> header AND len(fields) = len(names)
), named AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS field_position, unnest(names) AS field_name,
           store_at, date_at, sales_at
    FROM headers
)
SELECT file_id, named.field_position, field_name, named.field_position = store_at IS TRUE AS is_store,
       named.field_position = date_at IS TRUE AS is_date, named.field_position = sales_at IS TRUE AS is_target,
       count(value) AS filled,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM named LEFT JOIN cells USING (file_id, field_position) GROUP BY ALL
"""


def csv_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads and return each data line with its status, read from the accepted and quarantine tables."""
    accepted, quarantine = ingest_uploads(
        InputTables(spark, data_dir).upload_lines, create_scratch_folder(spark)
    )
    return accepted.select(
        *LINE_KEY, lit("ok").alias("status"), *STORE_DAY_KEYS, "sales"
    ).unionByName(
        quarantine.select(*LINE_KEY, col("reason").alias("status")),
        allowMissingColumns=True,
    )


UPLOAD_STATUS_SQL = f"{_PARSED_SQL} SELECT * FROM parsed"


def history_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert uploaded store-days into the cleaned history and return each row with its merge outcome."""
    tables = InputTables(spark, data_dir)
    return (
        merge_uploads(
            tables.history(), tables.upload_lines, create_scratch_folder(spark)
        )
        .read()
        .drop("line_no")
    )


MERGED_HISTORY_SQL = f"""{_PARSED_SQL}, changes AS (
    FROM parsed WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY store_id, trade_date ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT store_id, trade_date, coalesce(c.sales, h.sales) AS sales, h.sales AS previous_sales, file_id,
       CASE WHEN c.sales IS NULL THEN 'untouched' WHEN h.sales IS NULL THEN 'inserted'
            WHEN c.sales = h.sales THEN 'confirmed' ELSE 'updated' END AS outcome
FROM history h FULL JOIN changes c USING (store_id, trade_date)
"""
