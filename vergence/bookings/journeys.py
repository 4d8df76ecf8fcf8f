"""Client journey analysis across successive bookings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vergence.functions.numbers import null_to_zero, safe_divide, share
from vergence.model import codes, facts
from vergence.model.network import filter_to_salons
from vergence.operators.joins import join_dimension
from vergence.operators.overlaps import explode_pairs
from vergence.operators.timelines import TimelineSpec, estimate_rows_per_slice


def _completed_exams(visits: DataFrame) -> DataFrame:
    completed = visits.where(F.col("status_post") == codes.DONE)
    return facts.bookings(completed).dropna(subset="client_id")


def cancellation_chain(visits: DataFrame) -> DataFrame:
    """Return each cancellation's position in its streak and the client's next booking.

    Rows are first deduplicated per event, keeping the earliest registration and the
    alphabetically first status, since every terminal status sorts before ``planned``.
    """
    events = (
        facts.client_bookings(visits)
        .dropna(subset=["event_id", "registered_at"])
        .groupBy("client_id", "event_id")
        .agg(
            F.min("registered_at").alias("registered_at"),
            F.min("status_post").alias("status"),
        )
        .withColumn("day", F.to_date("registered_at"))
    )
    is_canceled = F.col("status") == codes.CANCELED
    timeline = TimelineSpec(
        "client_id", ["registered_at", "event_id"], estimate_rows_per_slice(visits)
    )
    return (
        timeline.annotate(
            events, next_of=["event_id", "status", "day"], run_of=is_canceled
        )
        .where(is_canceled)
        .select(
            "client_id",
            "event_id",
            F.col("run_position").cast("int"),
            F.col("next.event_id").alias("next_event_id"),
            F.col("next.status").alias("next_status"),
            F.datediff("next.day", "day").alias("days_to_next"),
        )
    )


def cross_location_moves(visits: DataFrame, salons: DataFrame) -> DataFrame:
    """Count salon transitions between consecutive completed exams, including same-salon pairs."""
    exams = (
        filter_to_salons(_completed_exams(visits), salons)
        .select("client_id", "exam_datetime", "pos")
        .distinct()
    )
    timeline = TimelineSpec(
        "client_id", ["exam_datetime", "pos"], estimate_rows_per_slice(visits)
    )
    return (
        timeline.annotate(exams, next_of=["pos"])
        .dropna(subset="next")
        .groupBy(F.col("pos").alias("from_pos"), F.col("next.pos").alias("to_pos"))
        .agg(
            F.count("*").alias("moves"), F.count_distinct("client_id").alias("clients")
        )
        .withColumn("share", share("moves", "from_pos"))
    )


def returning_clients(visits: DataFrame) -> DataFrame:
    """Count clients by number of completed exams.

    In the row where ``exams`` is 1, ``share_above`` is the repeat client rate. A short history
    understates this rate.
    """
    distribution = (
        _completed_exams(facts.domestic_visits(visits))
        .dropna(subset="event_id")
        .groupBy("client_id")
        .agg(F.count_distinct("event_id").alias("exams"))
        .groupBy("exams")
        .agg(F.count("*").alias("clients"))
    )
    more_exams_window = Window.orderBy(F.desc("exams")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    clients_above = null_to_zero(F.sum("clients").over(more_exams_window))
    total_clients = F.sum("clients").over(Window.partitionBy())
    return distribution.withColumns(
        {
            "share": share("clients"),
            "share_above": safe_divide(clients_above, total_clients),
        }
    )


def shared_clients(visits: DataFrame, salons: DataFrame) -> DataFrame:
    """Compute the shared client count and Jaccard similarity for each pair of salons.

    Clients are pre-aggregated by the set of salons they visited, so pairs are exploded from a few
    distinct sets rather than per client. Each set's size is bounded by the number of salons.
    """
    combinations = (
        filter_to_salons(facts.bookings(visits).dropna(subset="client_id"), salons)
        .groupBy("client_id")
        .agg(F.sort_array(F.collect_set("pos")).alias("visited"))
        .groupBy("visited")
        .agg(F.count("*").alias("clients"))
    )
    pairs = (
        explode_pairs(combinations, "visited", "pos_a", "pos_b", with_itself=True)
        .groupBy("pos_a", "pos_b")
        .agg(F.sum("clients").alias("shared"))
    )
    for side in "ab":
        pos_col = f"pos_{side}"
        market_lookup = salons.select("pos_code", "area").toDF(pos_col, f"area_{side}")
        # A salon's self-pair includes all its clients, so its maximum overlap is its client count.
        client_count = F.max("shared").over(Window.partitionBy(pos_col))
        pairs = join_dimension(pairs, market_lookup, pos_col).withColumn(
            f"clients_{side}", client_count
        )

    union_size = F.col("clients_a") + F.col("clients_b") - F.col("shared")
    return pairs.where(F.col("pos_a") != F.col("pos_b")).select(
        "pos_a",
        "pos_b",
        "shared",
        safe_divide("shared", union_size).alias("jaccard"),
        (F.col("area_a") == F.col("area_b")).alias("same_area"),
    )
