"""Replay an archived table to a streaming job in its original arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from ringledger.storage import Location, escape_glob


class Replay:
    """Replays a table unchanged into an inbox under ``folder``, in ``waves`` similar-sized batches.

    ``order_key`` is numeric; rows with equal keys go to the same batch. All batches are written in
    one pass and each is delivered by an atomic rename, so the job never sees a partial batch.
    """

    def __init__(self, df: DataFrame, order_key: Column, folder: str, waves: int):
        if waves < 1:
            raise ValueError("a replay needs at least one wave")
        self._spark = df.sparkSession
        self._schema = df.schema
        self._folder = folder
        self._delivered = 0
        position = order_key.cast("double")
        quantiles = [i / waves for i in range(1, waves)]
        bounds = df.select(position.alias("position")).approxQuantile(
            "position", quantiles, 0.01
        )
        batch_id = sum(((position > bound).cast("int") for bound in bounds), lit(0))
        df.withColumn("_wave", batch_id).write.partitionBy("_wave").parquet(
            f"{folder}/waiting"
        )
        Location(self._spark, f"{folder}/inbox").make_folder()

    def deliver_next(self) -> bool:
        """Move the next batch into the inbox and return whether it had any rows."""
        source = Location(
            self._spark, f"{self._folder}/waiting/_wave={self._delivered}"
        )
        self._delivered += 1
        target = Location(self._spark, f"{self._folder}/inbox/{self._delivered}")
        return source.exists() and source.move_to(target)

    def stream(self) -> DataFrame:
        """Read the inbox as a stream with the table's schema."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(escape_glob(f"{self._folder}/inbox"))
