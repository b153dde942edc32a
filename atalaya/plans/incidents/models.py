"""Weapon-use classification and municipality clustering on cleaned theft reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.operators import kmeans
from atalaya.operators.classification import fit_classifier
from atalaya.plans.domain import PLACE_COLUMNS
from atalaya.sources.scratch import cached, materialize

UNARMED = "NINGUNA"

# Each clustering feature is the share of a municipality's reports matching a (column, value) pair.
SEGMENT_FEATURES = {
    "share_madrugada": ("franja_horaria", "MADRUGADA"),
    "share_manana": ("franja_horaria", "MAÑANA"),
    "share_tarde": ("franja_horaria", "TARDE"),
    "share_noche": ("franja_horaria", "NOCHE"),
    "share_rural": ("zona", "RURAL"),
    "share_unarmed": ("arma_medio", UNARMED),
}


def is_armed() -> Column:
    """Check whether the report lists a weapon, ignoring case and padding; null if blank or null."""
    return F.nullif(F.upper(F.trim("arma_medio")), F.lit("")) != UNARMED


def score_armed(cleaned: DataFrame, first_year: int) -> DataFrame:
    """Add ``p_armed`` to reports from ``first_year`` onward, training the model on earlier years.

    Features cover location, hour and victim, so reports with no weapon information are scored too.
    """
    features = {
        "department": F.col("departamento"),
        "place": F.concat_ws("/", *PLACE_COLUMNS),
        "hour": F.col("hora_int"),
        "gender": F.col("genero"),
        "age": F.col("grupo_etario"),
        "zone": F.col("zona"),
    }
    labelled = cleaned.withColumn("armed", is_armed())
    year = F.col("anio")
    classifier = fit_classifier(
        labelled.filter(year < first_year), features, F.col("armed")
    )
    return classifier.score(labelled.filter(year >= first_year), "p_armed").select(
        *PLACE_COLUMNS,
        "fecha_hecho",
        "hora_hecho",
        "genero",
        "grupo_etario",
        "zona",
        "armed",
        "p_armed"
    )


def segment_municipalities(
    cleaned: DataFrame,
    num_segments: int = 4,
    min_reports: int = 20,
    num_inits: int = 24,
) -> DataFrame:
    """Cluster municipalities with at least ``min_reports`` reports on ``SEGMENT_FEATURES``.

    Uses the best of ``num_inits`` k-means runs, since a single run often converges to a poor local
    optimum.
    """
    share_exprs = (
        (F.count_if(F.col(column) == value) / F.count("*")).alias(name)
        for name, (column, value) in SEGMENT_FEATURES.items()
    )
    municipalities = cleaned.groupBy(*PLACE_COLUMNS).agg(
        F.count("*").alias("total"), *share_exprs
    )
    municipalities = materialize(municipalities.filter(F.col("total") >= min_reports))
    features = list(SEGMENT_FEATURES)
    with cached(municipalities.select(features)) as points:
        initial_centres = kmeans.init_kmeans_plus_plus(
            points, features, num_segments, num_inits
        )
        clusterings = kmeans.run_lloyd(
            points, features, initial_centres, tolerance=0.01
        )
    centres = sorted(min(clusterings).centres) if clusterings else []
    segmented = kmeans.with_cluster(municipalities, features, centres)
    return segmented.withColumn("segment", F.col("cluster") + 1).drop("cluster")
