"""The shared inputs of the modelling and profiling jobs.

``prepared`` is the model-ready rating table (P). ``coverage_split`` turns it
into train and validation: a seeded, exact 10% holdout stratified on rating
quartiles, with holdout rows of films or users that train lacks moved back to
train. The prepared ratings are written once, with the start of each row's hash. A row's
part follows from that, so the models read train from this table; ``stored`` writes
the parts as tables of their own for jobs that keep them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.operators.enrich import prepare
from ratekit.operators.split import checked_holdout, stratified_split, with_hash_head
from ratekit.sources.tables import read_films, read_rating_events
from ratekit.workspace import Workspace


def prepared(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """P: rating_events joined to films, with release and rating years."""
    return prepare(read_rating_events(spark, tables_dir), read_films(spark, tables_dir), keep)


@dataclass
class SplitTables:
    """The train and validation parts of one split.

    ``first`` is the stratified split, ``checked`` its holdout rows after the coverage check (written).
    Rows that the stratified split leaves in train are final.
    """

    workspace: Workspace
    first: DataFrame
    checked: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.workspace.spark

    def part(self, name: str) -> DataFrame:
        """One part (an empty part reads as no rows)."""
        checked = self.checked.where(F.col("split") == name)
        rows = self.first.where("split = 'train'").unionByName(checked) if name == "train" else checked
        return rows.drop("split")

    @property
    def train(self) -> DataFrame:
        return self.part("train")

    @property
    def validation(self) -> DataFrame:
        return self.part("validation")

    def stored(self, name: str = "split_stratified") -> "SplitTables":
        """The same parts, all of them written."""
        return replace(self, first=_write_parts(self.first, self.workspace, name))

    def labelled(self) -> DataFrame:
        """Both parts as one table with a ``split`` column."""
        return self.first.where("split = 'train'").unionByName(self.checked)


def split_prepared(rows: DataFrame, workspace: Workspace, name: str = "split",
                   hash_cols=("rating_id",), order_cols=("rating_id", "genres", "year_release"),
                   p: float = 0.1, seed: int = 1) -> SplitTables:
    """Write prepared ratings; split them by a stratified holdout plus coverage repair."""
    table = workspace.write(with_hash_head(rows, hash_cols, seed), f"{name}_prepared")
    first = stratified_split(table, "rating", hash_cols, order_cols, p=p, seed=seed,
                             store=lambda ranked: workspace.write(ranked, f"{name}_ranked"))
    return SplitTables(workspace, first, _write_parts(checked_holdout(first), workspace, name))


def _write_parts(labelled: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Write a labelled table partitioned by ``split``; without any rows it keeps its columns."""
    labelled.write.partitionBy("split").option("compression", "zstd").parquet(workspace.path(name))
    return workspace.spark.read.schema(labelled.schema).parquet(workspace.path(name))


def coverage_split(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> SplitTables:
    """Train and validation of the prepared ratings in ``tables_dir``."""
    ws = workspace or Workspace.create(spark, "split")
    return split_prepared(prepared(spark, tables_dir), ws)


def stratified(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The stratified split of P before coverage repair (split holdout/train)."""
    ws = workspace or Workspace.create(spark, "stratified")
    table = ws.write(with_hash_head(prepared(spark, tables_dir)), "prepared")
    return ws.write(stratified_split(table), "stratified")


def labelled_columns(df: DataFrame) -> DataFrame:
    """The split table in the column order of P followed by ``split``."""
    return df.select("rating_id", "user_id", "item_id", "rating", "genres", "year_release", "year_eval",
                     F.col("split").cast("string").alias("split"))
