"""Plans for crawling the landing folders."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwise import defaults
from reelwise.jobs import crawl
from reelwise.operators import landing
from reelwise.operators.landing import RATING_COLUMNS
from reelwise.operators.parsing import LINEAGE_COLUMNS
from reelwise.plans.sql_terms import (
    LANDED_CTE,
    boolean,
    try_cast_decimal,
    try_cast_integer,
)
from reelwise.sources import tables
from reelwise.sources.workspace import new_scratch_path, resolve_output_folder


def _get_landing_area(spark: SparkSession, data_dir: str) -> crawl.Area:
    return crawl.Area.at(spark, tables.path(data_dir, "landing_lines"))


def infer_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer each landing folder's schema from all of its values, and record it in a catalog."""
    catalog = crawl.refresh_catalog(
        _get_landing_area(spark, data_dir),
        resolve_output_folder(spark, output, "catalog"),
    )
    return catalog.read("columns").drop("ordinal")


INFER_SCHEMA_SQL = f"""
WITH {LANDED_CTE},
named AS (SELECT DISTINCT file_path, unnest(names) AS column_name FROM headers),
cells AS (
    SELECT file_path, column_name, fields[list_position(names, column_name)] AS cell
    FROM named LEFT JOIN data_lines USING (file_path))
SELECT split_part(file_path, '/', 1) AS folder, column_name,
       CASE count(cell) WHEN 0 THEN 'string' WHEN count({try_cast_integer("cell")}) THEN 'bigint'
            WHEN count({try_cast_decimal("cell")}) THEN 'double' WHEN count({boolean("cell")}) THEN 'boolean'
            ELSE 'string' END AS data_type,
       count(DISTINCT file_path) AS n_files, count(cell) AS n_values
FROM cells GROUP BY folder, column_name"""


def refresh_catalog_daily(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: datetime.date | None = None,
) -> DataFrame:
    """Register each day's files as a partition of their folder's SQL table, and track schema evolution."""
    landing_area = _get_landing_area(spark, data_dir)
    output = resolve_output_folder(spark, output, "catalog")
    catalog = crawl.refresh_catalog(landing_area, output, day)
    crawl.register_tables(catalog, landing_area, f"{output}/tables")
    return catalog.read("partitions")


REFRESH_CATALOG_DAILY_SQL = f"""
WITH {LANDED_CTE},
files AS (
    SELECT DISTINCT file_path, split_part(file_path, '/', 1) AS folder,
           TRY_CAST(regexp_extract(file_path, '^[^/]+/day=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/[^/]+$', 1) AS DATE)
               AS landed_on
    FROM landing_lines WHERE year(landed_on) > 0),
first_days AS (
    SELECT folder, name, min(landed_on) AS first_day
    FROM (SELECT folder, landed_on, unnest(names) AS name FROM files JOIN headers USING (file_path)) GROUP BY ALL),
days AS (
    SELECT folder, landed_on, count(DISTINCT file_path) AS n_files, count(line_no) AS n_rows
    FROM files LEFT JOIN data_lines USING (file_path) GROUP BY ALL)
SELECT folder, landed_on, n_files, n_rows,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (first_day = landed_on), '') AS new_columns,
       CAST(count(*) FILTER (first_day <= landed_on) AS INT) AS n_columns
FROM days LEFT JOIN first_days USING (folder) GROUP BY ALL"""


def read_landed_table(
    spark: SparkSession, data_dir: str, folder: str = "movies"
) -> DataFrame:
    """Crawl the landing area, and read one folder's files as a table using the inferred schema."""
    landing_area = _get_landing_area(spark, data_dir)
    return crawl.read_table(
        crawl.refresh_catalog(landing_area, new_scratch_path(spark, "catalog")),
        landing_area,
        folder,
    )


def query_crawled_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = defaults.DATABASE,
) -> DataFrame:
    """Register each landing folder as a SQL table, and report its daily column statistics."""
    landing_area = _get_landing_area(spark, data_dir)
    output = resolve_output_folder(spark, output, "catalog")
    registered_tables = crawl.register_tables(
        crawl.refresh_catalog(landing_area, output),
        landing_area,
        f"{output}/tables",
        database,
    )
    report = tables.create_local_df(
        spark,
        [],
        "folder string, landed_on date, column_name string, data_type string, n_rows bigint, n_null bigint, "
        "n_distinct bigint, min_number double, max_number double",
    )
    for folder, table_info in registered_tables.notes.items():
        column_stats = landing.daily_column_stats(
            spark.table(f"`{database}`.`{table_info['table']}`"), table_info["columns"]
        )
        report = report.unionByName(column_stats.withColumn("folder", lit(folder)))
    return report


QUERY_CRAWLED_TABLES_SQL = f"""
WITH dated AS (
    SELECT *, TRY_CAST(regexp_extract(file_path, '^[^/]+/day=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/[^/]+$', 1) AS DATE)
                  AS landed_on
    FROM landing_lines WHERE year(landed_on) > 0)
FROM (
    WITH landing_lines AS (FROM dated), {LANDED_CTE},
    cells AS (
        SELECT folder, landed_on, column_name, data_type, fields[list_position(names, column_name)] AS cell,
               CASE WHEN data_type IN ('bigint', 'double') THEN {try_cast_decimal("cell")} END AS number
        FROM data_lines JOIN dated USING (file_path, line_no)
        JOIN ({INFER_SCHEMA_SQL}) ON folder = split_part(file_path, '/', 1))
    SELECT folder, landed_on, column_name, data_type, count(*) AS n_rows, count(*) - count(cell) AS n_null,
           CASE data_type WHEN 'bigint' THEN count(DISTINCT {try_cast_integer("cell")}) WHEN 'double' THEN count(DISTINCT number)
                WHEN 'boolean' THEN count(DISTINCT lower(cell)) ELSE count(DISTINCT cell) END AS n_distinct,
           min(number) AS min_number, max(number) AS max_number
    FROM cells GROUP BY folder, landed_on, column_name, data_type)"""


def merge_new_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge landed rating files with differing headers into one table, and return its known columns."""
    output = resolve_output_folder(spark, output, "landed-ratings")
    crawl.merge_folder(_get_landing_area(spark, data_dir), output)
    return crawl.read_merged(spark, output).select(
        *LINEAGE_COLUMNS, *(name for name, _ in RATING_COLUMNS.values())
    )


MERGE_NEW_COLUMNS_SQL = f"""
WITH {LANDED_CTE}
SELECT file_path, line_no,
       {try_cast_integer("fields[list_position(names, 'user_id')]")} AS user_id,
       {try_cast_integer("fields[list_position(names, 'movie_id')]")} AS movie_id,
       {try_cast_decimal("fields[list_position(names, 'rating')]")} AS rating,
       {try_cast_integer("fields[list_position(names, 'timestamp')]")} AS rated_at,
       fields[list_position(names, 'device')] AS device,
       {boolean("fields[list_position(names, 'verified')]")} AS verified,
       fields[list_position(names, 'review')] AS review
FROM data_lines WHERE starts_with(file_path, 'ratings/')"""
