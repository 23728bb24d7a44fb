"""Export each zone's daily profile, as a single document or as one document per district."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    create_map,
    expr,
    lit,
    sort_array,
    struct,
)

from citytide.functions.jsontext import JsonEnvelope, to_json_members
from citytide.functions.times import format_local_minute
from citytide.operators.profiles import (
    METRICS,
    compute_date_coverage,
    explode_daily_profiles,
    build_daily_profiles,
    select_valid_facts,
    compute_rounded_means,
)
from citytide.operators.zones import with_district
from citytide.sources.documents import Publication
from citytide.sources.sinks import read_keyed_texts, write_keyed_texts
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint, resolve_output_folder

PROFILE_FILE = "profile.js"


def zone_profiles(hourly: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Return one row per zone with facts: its names, its district, and 24 rounded means and counts per metric."""
    return with_district(
        build_daily_profiles(compute_rounded_means(select_valid_facts(hourly))),
        zone_dim,
    )


def build_profile_envelope(
    coverage: dict, now: datetime | str | None = None
) -> JsonEnvelope:
    """Build the JSON envelope for the zone entries. ``generated`` is the run time, so stale data can be detected."""
    date_range = [coverage["first_date"], coverage["last_date"]]
    envelope = JsonEnvelope.around(
        generated=format_local_minute(now),
        range=date_range,
        days=coverage["days"],
        dongs={},
    )
    return envelope.assigned_to("PROFILE")


def _zone_entry() -> Column:
    return to_json_members(create_map("code", struct("name", "gu", "m", "obs")))


def add_profile_document(
    publication: Publication,
    profiles: DataFrame,
    coverage: dict,
    now: datetime | str | None,
) -> int:
    """Add the profile document to ``publication``, sorted by code for stable diffs, and return its size."""
    entries = profiles.orderBy("code").select(_zone_entry())
    return publication.add(PROFILE_FILE, build_profile_envelope(coverage, now), entries)


def zone_profile_export(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    now: datetime | str | None = None,
) -> DataFrame:
    """Publish ``profile.js`` and return its contents as 24 rows per zone, with the date coverage of the facts."""
    hourly = read_table(spark, location, "zone_hourly")
    coverage = compute_date_coverage(hourly).first().asDict()
    profiles = checkpoint(
        zone_profiles(hourly, read_table(spark, location, "zone_dim"))
    )
    with Publication(
        spark, resolve_output_folder(spark, out_dir, "site")
    ) as publication:
        add_profile_document(publication, profiles, coverage, now)
    coverage_types = {"first_date": "date", "last_date": "date", "days": "bigint"}
    coverage_columns = {
        name: lit(coverage[name]).cast(data_type)
        for name, data_type in coverage_types.items()
    }
    return explode_daily_profiles(profiles, "name", "gu").withColumns(coverage_columns)


def district_profile_documents(
    spark: SparkSession,
    location: Location,
    out_dir: str | None = None,
    now: datetime | str | None = None,
) -> DataFrame:
    """Publish one profile document per district under ``district_profiles``, so a page loads only what it displays.

    Returns each document with its zone, filled slot and observation counts. A document is a single value and is built
    in one task. It takes about 1 KB per zone in the district, regardless of the number of facts.
    """
    hourly = read_table(spark, location, "zone_hourly")
    envelope = build_profile_envelope(
        compute_date_coverage(hourly).first().asDict(), now
    )
    counts_sql = f"concat({', '.join(f'obs.{metric}' for metric in METRICS)})"
    zones = zone_profiles(hourly, read_table(spark, location, "zone_dim")).select(
        "district",
        struct("code", _zone_entry().alias("text")).alias("entry"),
        expr(f"size(filter({counts_sql}, n -> n > 0)) AS filled_slots"),
        expr(f"aggregate({counts_sql}, 0L, (total, n) -> total + n) AS observations"),
    )
    documents = checkpoint(
        zones.groupBy("district").agg(
            count("*").alias("zones"),
            F.sum("filled_slots").alias("filled_slots"),
            F.sum("observations").alias("observations"),
            envelope.wrap(sort_array(collect_list("entry"))["text"]).alias("document"),
        )
    )
    write_keyed_texts(
        documents,
        f"{resolve_output_folder(spark, out_dir, 'site')}/district_profiles",
        "district",
        "document",
    )
    return documents


def read_district_document(
    spark: SparkSession, out_dir: str, district: str
) -> DataFrame:
    """Read one district's published ``document``. Its folder is named after the SHA-256 hash of the district name."""
    return read_keyed_texts(
        spark, f"{out_dir}/district_profiles", "district", district
    ).toDF("document")
