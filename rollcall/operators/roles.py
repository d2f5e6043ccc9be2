"""Learn which columns hold usernames and emails from grids with headers; predict the rest.

Each column of each grid is described by a few value statistics (share of address-shaped
values, of values with '@', spaces, digits or capitals, mean length, fill rate), computed by one
grouped aggregate over the exploded cells. Grids whose first row names both roles label their
columns 'username', 'email' or 'other'. The model is a nearest-centroid classifier on
standardised features: its parameters are a fixed-size table (roles x features), the only thing
brought to the driver. Headerless grids then get, per grid, the column closest to the email
centroid and, among the others, the column closest to the username centroid. The per-column
features (one row per grid column) are stored once, since fitting and predicting both read them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import utrim
from rollcall.operators import layout as lay
from rollcall.session import materialize

GRID = lay.GRID
FEATURES = ["f_addr", "f_at", "f_space", "f_digit", "f_upper", "f_len", "f_fill"]
ROLES = ["username", "email", "other"]


def _header_hits(cells: DataFrame) -> DataFrame:
    """Per grid: header row, and the last username and email hit in it (null when none)."""
    header = cells.groupBy(*GRID).agg(F.min_by("cells", "row_no").alias("cells"), F.min("row_no").alias("header_row"))
    n = lay.normalized_cells(markup=True)
    users = lay.HTML_USER_TOKENS
    emails = lay.HTML_EMAIL_TOKENS
    uflags = F.transform(n, lambda x: lay._contains_any(x, users))
    eflags = F.transform(n, lambda x: ~lay._contains_any(x, users) & lay._contains_any(x, emails))
    return header.select(*GRID, "header_row", lay._last_hit(uflags).alias("hu"), lay._last_hit(eflags).alias("he"))


def column_features(cells: DataFrame, hits: DataFrame) -> DataFrame:
    """Value statistics per (grid, col): data rows only (after the header row when it has hits)."""
    start = F.when(F.col("hu").isNotNull() | F.col("he").isNotNull(), F.col("header_row") + 1).otherwise(F.col("header_row"))
    data = cells.join(hits.select(*GRID, start.alias("first")), GRID).where(F.col("row_no") >= F.col("first"))
    vals = (data.select(*GRID, F.posexplode("cells").alias("pos", "v"))
            .select(*GRID, (F.col("pos") + 1).alias("col"), F.coalesce(utrim("v"), F.lit("")).alias("v")))
    filled = F.col("v") != ""
    lower = F.lower("v")
    stats = vals.groupBy(*GRID, "col").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(filled).alias("nb"),
        F.count_if(filled & lower.rlike(r"^[^@\s]+@[^@\s]+\.[^@\s]+$")).alias("addr"),
        F.count_if(F.col("v").contains("@")).alias("at"),
        F.count_if(F.col("v").contains(" ")).alias("space"),
        F.count_if(F.col("v").rlike("[0-9]")).alias("digit"),
        F.count_if(F.col("v") != lower).alias("upper"),
        F.avg(F.when(filled, F.length("v"))).alias("len"),
    )
    nb = F.greatest(F.col("nb"), F.lit(1))
    return stats.select(
        *GRID, "col",
        (F.col("addr") / nb).alias("f_addr"), (F.col("at") / nb).alias("f_at"),
        (F.col("space") / nb).alias("f_space"), (F.col("digit") / nb).alias("f_digit"),
        (F.col("upper") / nb).alias("f_upper"), F.log1p(F.coalesce(F.col("len"), F.lit(0.0))).alias("f_len"),
        (F.col("nb") / F.greatest(F.col("n"), F.lit(1))).alias("f_fill"),
    )


def labelled_columns(features: DataFrame, hits: DataFrame) -> DataFrame:
    """Columns of grids whose header names both roles, with their role."""
    both = hits.where(F.col("hu").isNotNull() & F.col("he").isNotNull())
    role = (F.when(F.col("col") == F.col("hu"), F.lit("username"))
            .when(F.col("col") == F.col("he"), F.lit("email")).otherwise(F.lit("other")))
    return features.join(both.select(*GRID, "hu", "he"), GRID).withColumn("role", role).drop("hu", "he")


def fit_centroids(labelled: DataFrame) -> dict:
    """Feature means and deviations, and per-role centroids of the standardised features."""
    moments = labelled.agg(*[F.avg(f).alias(f"m_{f}") for f in FEATURES],
                           *[F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES]).first()
    mean = {f: float(moments[f"m_{f}"] or 0.0) for f in FEATURES}
    std = {f: float(moments[f"s_{f}"] or 0.0) or 1.0 for f in FEATURES}
    z = labelled.select("role", *[((F.col(f) - mean[f]) / std[f]).alias(f) for f in FEATURES])
    rows = z.groupBy("role").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
    centroids = {r["role"]: {f: float(r[f]) for f in FEATURES} for r in rows}
    return {"mean": mean, "std": std, "centroids": centroids}


def _distance(model: dict, role: str) -> Column:
    c = model["centroids"].get(role)
    if c is None:
        return F.lit(math.inf)
    total = F.lit(0.0)
    for f in FEATURES:
        zf = (F.col(f) - model["mean"][f]) / model["std"][f]
        total = total + (zf - c[f]) * (zf - c[f])
    return total


def predict_layouts(features: DataFrame, model: dict) -> DataFrame:
    """Per grid: the column nearest the email centroid, then the other column nearest username."""
    scored = features.select(*GRID, "col", _distance(model, "email").alias("d_email"),
                             _distance(model, "username").alias("d_user"))
    email = scored.groupBy(*GRID).agg(F.min(F.struct("d_email", "col")).getField("col").alias("email_col"))
    user = (scored.join(email, GRID).where(F.col("col") != F.col("email_col"))
            .groupBy(*GRID).agg(F.min(F.struct("d_user", "col")).getField("col").alias("user_col")))
    return (email.join(user, GRID, "left")
            .select(*GRID, F.coalesce("user_col", "email_col").cast("int").alias("user_col"),
                    F.col("email_col").cast("int").alias("email_col")))


def learn_column_roles(cells: DataFrame) -> DataFrame:
    """Predicted username and email columns of the grids whose first row names neither role."""
    hits = materialize(_header_hits(cells), "role-header-hits")
    features = materialize(column_features(cells, hits), "role-features")
    model = fit_centroids(labelled_columns(features, hits))
    headerless = hits.where(F.col("hu").isNull() & F.col("he").isNull()).select(*GRID)
    return predict_layouts(features.join(headerless, GRID, "left_semi"), model)


def held_out_accuracy(cells: DataFrame, folds: int = 2) -> DataFrame:
    """Train on some labelled grids, predict the others, and score against their headers.

    Grids are split by a hash of their key; returns grids scored, and the share whose email
    column and whose username column were predicted right.
    """
    hits = materialize(_header_hits(cells), "role-header-hits")
    features = materialize(column_features(cells, hits), "role-features")
    labelled = labelled_columns(features, hits)
    fold = F.pmod(F.xxhash64(*GRID), F.lit(folds))
    model = fit_centroids(labelled.where(fold != 0))
    test_grids = hits.where(F.col("hu").isNotNull() & F.col("he").isNotNull() & (fold == 0)).select(*GRID, "hu", "he")
    predicted = predict_layouts(features.join(test_grids.select(*GRID), GRID, "left_semi"), model)
    scored = predicted.join(test_grids, GRID)
    return scored.agg(F.count(F.lit(1)).alias("grids"),
                      F.avg((F.col("email_col") == F.col("he")).cast("double")).alias("email_accuracy"),
                      F.avg((F.col("user_col") == F.col("hu")).cast("double")).alias("user_accuracy"))
