"""How likely each user is to cancel, learned from what users did before a cutoff.

Users are dealt into folds by a hash of their id. A fold's users are scored
by a logistic regression fitted on all other folds, so no user's own outcome
takes part in that user's risk.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.functions.columns import PLAY_PAGE, parse_user_id

CANCELLED = "Cancellation Confirmation"
#: Pages whose share of a user's rows tells how content the user is.
PAGES = {"plays": PLAY_PAGE, "adverts": "Roll Advert", "liked": "Thumbs Up", "disliked": "Thumbs Down", "playlist": "Add to Playlist",
         "friends": "Add Friend", "downgrade": "Downgrade", "downgraded": "Submit Downgrade", "upgrade": "Upgrade",
         "upgraded": "Submit Upgrade", "help": "Help", "errors": "Error", "settings": "Settings", "cancel": "Cancel"}
DAY = 86_400_000


def user_features(log: DataFrame, cutoff: str) -> DataFrame:
    """user_id, ``cancelled`` (at or after the cutoff) and what each user did before it.

    Only users with rows before the cutoff, none of them a cancellation.
    Repeated rows count once.
    """
    end = F.unix_millis(F.to_timestamp(F.lit(cutoff)))
    rows = log.select(parse_user_id("userId").alias("user_id"), "ts", "page", "level", "registration", F.col("sessionId").alias("session"),
                      F.col("itemInSession").alias("item")).where(F.col("user_id").isNotNull()).distinct()
    early, cancels = F.col("ts") < end, F.col("page") == CANCELLED
    days = F.floor(F.col("ts") / DAY)

    def counted(which: Column) -> Column:
        return F.count_if(early & which)

    users = rows.groupBy("user_id").agg(
        F.count_if(early).alias("events"), counted(cancels).alias("gone"), F.count_if(~early & cancels).alias("later"),
        *[counted(F.col("page") == page).alias(name) for name, page in PAGES.items()],
        counted(F.col("level") == "paid").alias("paid"), counted(F.col("ts") >= end - 7 * DAY).alias("last_week"),
        F.approx_count_distinct(F.when(early, days)).alias("days"), F.approx_count_distinct(F.when(early, F.col("session"))).alias("sessions"),
        ((end - F.max(F.when(early, F.col("ts")))) / DAY).alias("idle"), ((end - F.min(F.when(early, F.col("ts")))) / DAY).alias("seen"),
        F.coalesce((end - F.min(F.when(early, F.col("registration")))) / DAY, F.lit(0.0)).alias("member"),
        F.max(F.when(early, F.struct("ts", (F.col("level") == "paid").cast("double").alias("paid"))))["paid"].alias("paid_now"))
    shares = [(F.col(c) / F.col("events")).alias(f"{c}_share") for c in (*PAGES, "paid", "last_week")]
    sizes = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in ("events", "days", "sessions", "idle", "seen", "member", *PAGES)]
    return users.where("events > 0 and gone = 0").select(
        "user_id", (F.col("later") > 0).alias("cancelled"), F.coalesce("paid_now", F.lit(0.0)).alias("paid_now"), *shares, *sizes)


def churn_risk(features: DataFrame, folds: int = 5, penalty: float = 0.1) -> DataFrame:
    """``user_id``, ``cancelled`` and ``risk`` (0 to 1) of each row of stored :func:`user_features`.

    Risk is 0 where no user of the other folds cancelled.
    """
    names = [c for c in features.columns if c not in ("user_id", "cancelled")]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(features).select(
        "user_id", "cancelled", F.col("cancelled").cast("double").alias("label"), "features", F.pmod(F.xxhash64("user_id"), F.lit(folds)).alias("fold"))
    counts = {r["fold"]: (r["users"], r["cancelled"]) for r in
              rows.groupBy("fold").agg(F.count("*").alias("users"), F.sum("label").alias("cancelled")).collect()}
    scored = rows.where("false").select("user_id", "cancelled", F.lit(0.0).alias("risk"))
    for fold in sorted(counts):
        own, others = rows.where(F.col("fold") == fold), [n for f, n in counts.items() if f != fold]
        users, cancelled = (sum(n) for n in zip(*others)) if others else (0, 0)
        risk = F.lit(cancelled / users if users else 0.0)
        if 0 < cancelled < users:
            model = LogisticRegression(regParam=penalty, maxIter=50).fit(rows.where(F.col("fold") != fold))
            own, risk = model.transform(own), vector_to_array("probability")[1]
        scored = scored.union(own.select("user_id", "cancelled", risk.alias("risk")))
    return scored


def ranking_quality(scored: DataFrame) -> DataFrame:
    """``users``, ``cancelled`` and ``auc``: how often a user who cancelled has a higher risk than one who did not.

    No user was learned from in the model that scored that user. Null where
    all users or none cancelled.
    """
    labels = scored.select(F.col("cancelled").cast("double").alias("label"), F.col("risk").alias("rawPrediction"))
    users, cancelled = scored.agg(F.count("*"), F.count_if("cancelled")).first()
    auc = BinaryClassificationEvaluator().evaluate(labels) if 0 < cancelled < users else None
    return scored.sparkSession.createDataFrame([(users, cancelled, auc)], "users long, cancelled long, auc double")
