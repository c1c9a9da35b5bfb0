"""Top-N unrated films per user under an additive bias model.

With prediction = mu + b_item + b_user, a user's ranking of films is the
global ranking by film effect, so a user's best N unrated films lie among the
first N + r_u films of that ranking, r_u being the number of films the user
rated. Only the rated films among those push the list further down, so the
first N plus their number are enough. Candidates are generated per user as position blocks (so a very active
user's candidates spread over many tasks), rated positions are removed with
an anti join, and per user only the first blocks holding N candidates are
ranked. No window ever sees more than about one block per user, and no step
pairs users with all films.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.operators.effects import EffectModel
from ratekit.operators.ranking import global_positions
from ratekit.workspace import Workspace

BLOCK = 1024


def recommend(train: DataFrame, model: EffectModel, workspace: Workspace, n: int = 10,
              user: str = "user_id", item: str = "item_id") -> DataFrame:
    """user_id, rank 1..n, item_id, prediction for each user of ``train``.

    ``model`` must have keys (item, user). Candidates are the films of train
    the user has not rated in train; ties go to the smaller film id.
    """
    if model.keys[:2] != [item, user]:
        raise ValueError(f"model keys must start with {item}, {user}")
    items = model.tables[0].select(item, F.col("effect").alias("b_item"))
    users = model.tables[1].select(user, F.col("effect").alias("b_user"))
    ranked = global_positions(items, [F.desc("b_item"), F.asc(item)], workspace, "item_rank")
    n_items = items.count()
    pairs = workspace.write(train.select(user, item).distinct(), "rated_pairs")
    rated = workspace.write(pairs.groupBy(user).agg(F.count(F.lit(1)).alias("_rated")), "rated_counts")
    high = pairs.join(ranked.select(item, "pos"), item).join(rated, user).where(F.col("pos") <= F.col("_rated") + n)
    rated_pos = workspace.write(high.select(user, "pos"), "rated_positions")
    # Users who rated none of the highest films still get the first N.
    found = rated_pos.unionAll(rated.select(user, F.lit(None).cast("bigint")))
    reach = found.groupBy(user).agg(F.least(F.count("pos") + n, F.lit(n_items)).alias("_reach"))
    blocks = reach.select(user, "_reach", F.explode(F.sequence(F.lit(0), F.floor((F.col("_reach") - 1) / BLOCK)
                                                               .cast("int"))).alias("_blk"))
    # spread the blocks before expanding each into positions
    blocks = blocks.repartition(user, "_blk")
    first = F.col("_blk") * BLOCK + 1
    last = F.least(F.col("_reach"), (F.col("_blk") + 1) * BLOCK)
    cand = blocks.select(user, "_blk", F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"))).alias("pos"))
    free = workspace.write(cand.join(rated_pos, [user, "pos"], "left_anti"), "candidates")
    per_block = free.groupBy(user, "_blk").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(user).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    needed = before.where(F.col("_before") < n).select(user, "_blk")
    short = free.join(needed, [user, "_blk"])
    scored = (short.join(ranked.select("pos", item, "b_item"), "pos")
              .join(users, user, "left")
              .withColumn("prediction", F.lit(model.mu) + F.col("b_item") + F.col("b_user")))
    top = Window.partitionBy(user).orderBy(F.desc("prediction"), F.asc(item))
    return (scored.withColumn("rank", F.row_number().over(top).cast("int"))
            .where(F.col("rank") <= n).select(user, "rank", item, "prediction"))
