"""Geographic distribution of customers relative to salon locations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.geo import distance_km, latitude_band
from vergence.functions.numbers import is_finite, safe_divide, share
from vergence.functions.text import normalise_text, has_text
from vergence.marts.customers import geo_coverage
from vergence.model import facts
from vergence.model.network import filter_to_salons, open_on_any_day
from vergence.model.periods import Period
from vergence.model.profiles import identified_profiles, is_returning, zip_prefix
from vergence.operators.joins import join_dimension
from vergence.operators.ranking import top_rows
from vergence.operators.totals import sum_by_key
from vergence.session import checkpointed
from vergence.sources.tables import Tables

# Smaller groups are suppressed from the map because they could identify individuals.
MIN_MAPPED_CUSTOMERS = 11

# Radius of a salon's catchment area.
CATCHMENT_KM = 20


def aggregate_customer_locations(profiles: DataFrame, places: DataFrame) -> DataFrame:
    """Count customers per postal prefix and home city, joined to the known prefix centroids."""
    centroids = (
        places.where(F.col("kind") == "zip_prefix")
        .dropna(subset=["lat", "lng"])
        .select(F.col("place_code").alias("zip_prefix"), "lat", "lng", "ad_targeted")
    )
    locations = join_dimension(
        geo_coverage(profiles, MIN_MAPPED_CUSTOMERS), centroids, "zip_prefix"
    )
    return locations.withColumn(
        "new_customers", F.col("customers") - F.col("returning_customers")
    )


def zip_heatmap(profiles: DataFrame, places: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank the ``top_n`` largest customer locations and flag untargeted ones as ``whitespace``."""
    keys = ["zip_prefix", "city"]
    locations = checkpointed(aggregate_customer_locations(profiles, places))
    top_locations = top_rows(locations, top_n, [F.desc("customers"), *keys], "top_rank")
    return locations.join(top_locations.select(*keys, "top_rank"), keys, "left").select(
        *keys,
        "lat",
        "lng",
        "customers",
        "returning_customers",
        safe_divide(100 * F.col("new_customers"), "customers").alias("new_pct"),
        F.col("avg_order_value").alias("aov"),
        "top_rank",
        (~F.col("ad_targeted").eqNullSafe(True)).alias("whitespace"),
    )


def salon_catchment(
    profiles: DataFrame,
    places: DataFrame,
    salons: DataFrame,
    radii_km: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Count mapped customers within each radius of each geocoded salon; catchments may overlap.

    Distances are computed only to salons in the same or an adjacent latitude band.
    """
    band = latitude_band("lat", max(radii_km))
    catchments = (
        salons.dropna(subset=["lat", "lng"])
        .withColumn("radius_km", F.explode(F.lit(list(radii_km))))
        .withColumn("band", F.explode(F.sequence(band - 1, band + 1)))
        .select("pos_code", "radius_km", "band", "lat", "lng")
        .withColumnsRenamed({"lat": "salon_lat", "lng": "salon_lng"})
    )
    locations = aggregate_customer_locations(profiles, places).withColumn("band", band)
    distance = distance_km("salon_lat", "salon_lng", "lat", "lng")
    within_radius = join_dimension(locations, catchments, "band").where(
        distance <= F.col("radius_km")
    )
    measures = ["customers", "new_customers", "returning_customers"]
    return sum_by_key(
        catchments, within_radius, by=["pos_code", "radius_km"], measures=measures
    )


def cross_city_flow(profiles: DataFrame, salons: DataFrame) -> DataFrame:
    """Count customers living in towns without a salon, grouped by normalised town name."""
    town = normalise_text(F.trim("city")).alias("town")
    customer_towns = profiles.select(town, "customer_type").where(has_text("town"))
    without_salon = join_dimension(
        customer_towns, salons.select(town), "town", "left_anti"
    )
    returning_count = F.count_if(is_returning()).alias("returning_customers")
    towns = checkpointed(
        without_salon.groupBy("town").agg(
            F.count("*").alias("customers"), returning_count
        )
    )
    return towns.withColumn(
        "share", safe_divide("customers", towns.agg(F.sum("customers")).scalar())
    )


def expansion_signals(tables: Tables, period: Period, as_of: date) -> DataFrame:
    """Compute buyers, revenue and distance to the nearest open salon per postal district.

    Districts beyond ``CATCHMENT_KM`` are ranked by revenue. A buyer with multiple addresses is
    assigned to the lowest postal prefix that has valid coordinates.
    """
    has_coordinates = is_finite("lat") & is_finite("lng")
    centroids = tables.places.where(
        (F.col("kind") == "zip_prefix") & has_coordinates
    ).select(F.col("place_code").alias("zip_prefix"), "lat", "lng")
    addresses = identified_profiles(tables.customer_profiles).select(
        "client_id", zip_prefix()
    )
    client_zips = (
        join_dimension(addresses, centroids, "zip_prefix", "left_semi")
        .groupBy("client_id")
        .agg(F.min("zip_prefix").alias("zip_prefix"), F.lit(1).alias("buyers"))
    )
    purchases = facts.purchases(tables.order_lines, period)
    buyers = sum_by_key(purchases, by=["client_id"], measures=["cents"]).join(
        client_zips, "client_id"
    )
    districts = sum_by_key(buyers, by=["zip_prefix"], measures=["buyers", "cents"])

    def to_distance_struct(salon: Column) -> Column:
        distance = distance_km("lat", "lng", salon["lat"], salon["lng"])
        return F.struct(
            distance.alias("distance_km"), salon["pos_code"].alias("nearest_pos")
        )

    open_salons = tables.salons.where(
        has_coordinates & open_on_any_day(F.lit(as_of), F.lit(as_of))
    )
    salon_array = open_salons.agg(
        F.collect_list(F.struct("pos_code", "lat", "lng"))
    ).scalar()
    is_outside_catchment = F.col("nearest.distance_km") > CATCHMENT_KM
    rank = F.row_number().over(
        Window.partitionBy(is_outside_catchment).orderBy(F.desc("cents"), "zip_prefix")
    )
    return (
        join_dimension(districts, centroids, "zip_prefix")
        .withColumn("salons", salon_array)
        .withColumn("nearest", F.array_min(F.transform("salons", to_distance_struct)))
        .select(
            "zip_prefix",
            "buyers",
            facts.revenue(),
            "nearest.nearest_pos",
            "nearest.distance_km",
            F.when(is_outside_catchment, rank).alias("expansion_rank"),
        )
    )


def salon_zip_reach(
    visits: DataFrame, profiles: DataFrame, salons: DataFrame, recent_period: Period
) -> DataFrame:
    """Return the client count and first booking month per salon and postal prefix.

    A prefix is new if it had no bookings in that market before the start of ``recent_period``.
    """
    salon_clients = (
        facts.bookings(visits)
        .dropna(subset="client_id")
        .groupBy("client_id", "pos")
        .agg(F.min("month").alias("month"))
    )
    client_zips = (
        identified_profiles(profiles)
        .where(has_text("zip"))
        .select("client_id", zip_prefix())
        .distinct()
    )
    reach = (
        filter_to_salons(salon_clients, salons)
        .join(client_zips, "client_id")
        .groupBy("pos", "zip_prefix", "area")
        .agg(F.count("*").alias("clients"), F.min("month").alias("first_month"))
    )
    area_first_month = F.min("first_month").over(
        Window.partitionBy("area", "zip_prefix")
    )
    return reach.select(
        "pos",
        "zip_prefix",
        "area",
        "clients",
        share("clients", "pos").alias("share"),
        "first_month",
        area_first_month.alias("area_first_month"),
        (area_first_month >= recent_period.first).alias("is_new"),
    )
