"""Reports on the star catalog and on raw star readings."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.jobs.stars import export_stars, generate_stars_job, sort_stars
from tallyweave.operators import audits, stars
from tallyweave.plans import sql_fragments as sql
from tallyweave.sources.dataset import load_table
from tallyweave.storage import paths, scratch


def generate_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic stars matching the catalog's row count, write them as text and read them back."""
    return generate_stars_job(
        spark,
        scratch.new_scratch_path(spark, "stars"),
        _load_catalog(spark, data_dir).count(),
    ).rows


def closest_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 closest stars in the catalog, excluding null distances."""
    return stars.closest_with_known_distance(_load_catalog(spark, data_dir))


CLOSEST_STARS_SQL = """
SELECT row_number() OVER (ORDER BY distance, name NULLS FIRST) AS place, name, distance
FROM star_catalog WHERE distance IS NOT NULL QUALIFY place <= 100
"""


def closest_stars_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 closest stars with a parseable distance in each input file."""
    return stars.closest_with_known_distance(
        _load_readings(spark, data_dir), per="file_name"
    )


CLOSEST_STARS_PER_FILE_SQL = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY distance, name NULLS FIRST) AS place,
    name, distance
FROM {sql.PARSED_STARS} WHERE distance IS NOT NULL QUALIFY place <= 100
"""


def stars_sorted_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full catalog by distance, write it to sorted files and read it back."""
    return sort_stars(
        _load_catalog(spark, data_dir), scratch.new_scratch_path(spark, "sorted-stars")
    ).rows


STARS_SORTED_BY_DISTANCE_SQL = """
SELECT row_number() OVER (ORDER BY distance NULLS FIRST, name NULLS FIRST) AS place, name, distance FROM star_catalog
"""


def star_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as text and return the lines. Rows that cannot be encoded are quarantined."""
    output_dir = scratch.new_scratch_path(spark, "star-export")
    return export_stars(
        _load_catalog(spark, data_dir),
        paths.join(output_dir, "stars"),
        paths.join(output_dir, "quarantine"),
    ).rows


STAR_TEXT_EXPORT_SQL = r"""
SELECT coalesce(name, '\N') || chr(1) || coalesce(distance::VARCHAR, '\N') AS line
FROM star_catalog WHERE name IS NULL OR NOT (name = '\N' OR regexp_matches(name, '[\x01\r\n]'))
"""


def star_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-width histogram of star distances with cumulative counts."""
    return stars.distance_bands(_load_catalog(spark, data_dir))


STAR_DISTANCE_HISTOGRAM_SQL = """
SELECT distance >> 55 AS band, count(*) AS num_stars, sum(count(*)) OVER (ORDER BY band)::BIGINT AS stars_within,
    min(distance) AS min_distance, max(distance) AS max_distance
FROM star_catalog WHERE distance IS NOT NULL GROUP BY band
"""


def star_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of star distance."""
    return stars.distance_percentiles(_load_catalog(spark, data_dir))


STAR_DISTANCE_QUANTILES_SQL = """
SELECT pct::INTEGER AS pct, distances[greatest(1, (pct * len(distances) + 99) // 100)] AS distance
FROM (SELECT unnest(range(101)) AS pct, distances
      FROM (SELECT list(distance ORDER BY distance) AS distances FROM star_catalog WHERE distance IS NOT NULL))
WHERE distances IS NOT NULL
"""


def star_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw star file to detect corruption before it affects the closest-star rankings."""
    return audits.profile_star_files(_load_readings(spark, data_dir))


STAR_FILE_PROFILE_SQL = f"""
SELECT file_name, count(*) AS num_lines, count(*) - count(distance) AS null_distances,
    count(*) FILTER (name IS NULL OR NOT regexp_full_match(name, '[A-Z]{{10}}[0-9]{{12}}')) AS odd_names,
    min(distance) AS min_distance, max(distance) AS max_distance, sum(distance)::DECIMAL(38, 0) AS total_distance
FROM {sql.PARSED_STARS} GROUP BY 1
"""


def repeated_star_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate star names in the catalog and report whether their distances match."""
    return audits.find_duplicate_names(_load_catalog(spark, data_dir))


REPEATED_STAR_NAMES_SQL = """
SELECT name, count(*) AS num_rows, count(DISTINCT distance) AS num_distances,
    min(distance) AS min_distance, max(distance) AS max_distance
FROM star_catalog WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def _load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "star_catalog")


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stars.parse_stars(load_table(spark, data_dir, "star_lines"))
