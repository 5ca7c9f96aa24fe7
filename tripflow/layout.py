"""Where each layer of a chain lives, and how a layer is reset.

A chain has a root folder. Every layer keeps a ``_CURRENT`` pointer (its newest
``_CURRENT-<n>`` file) naming its
live generation; its data and the checkpoints of the streams writing it sit in
that generation. Resetting a layer (and every layer built from it) points it
at a fresh, empty generation, so a full reload starts clean while nothing already written is deleted.

Bronze has one sink per feed: two streams appending to one Parquet sink folder
would lose rows, so readers take the union of the feed folders.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripflow import fs
from tripflow.schemas import BRONZE, GOLD, GOLD_COLUMNS, SILVER, ZONES
from tripflow.sinks.gold_table import GoldTable

LAYERS = ("zones", "bronze", "silver", "gold")
# Layers built from each layer, in the order they are derived.
DOWNSTREAM = {"zones": ("silver", "gold"), "bronze": ("silver", "gold"), "silver": ("gold",), "gold": ()}
FEEDS = ("files", "messages")
TABLE_NAMES = {"zones": "zones_bronze", "bronze": "tripdata_bronze", "silver": "tripdata_silver",
               "gold": "tripdata_gold"}


@dataclass(frozen=True)
class Layout:
    spark: SparkSession
    root: str
    #: Feeds that bronze holds, each in a sink of its own.
    feeds: tuple[str, ...] = FEEDS

    def _layer_root(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def generation(self, layer: str) -> str:
        gen = fs.get_pointer(self.spark, self._layer_root(layer), "CURRENT")
        if gen is None:
            gen = "gen-0"
            fs.set_pointer(self.spark, self._layer_root(layer), "CURRENT", gen)
        return gen

    def layer_dir(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{self.generation(layer)}"

    def table(self, layer: str) -> str:
        return f"{self.layer_dir(layer)}/data"

    def bronze_feed(self, feed: str) -> str:
        return f"{self.table('bronze')}/{feed}"

    def gold_changes(self) -> str:
        return f"{self.layer_dir('gold')}/changes"

    def query_name(self, base: str) -> str:
        """Stream name unique to this chain, so several chains can share a session."""
        return f"{base}_{self.root.rstrip('/').rsplit('/', 1)[-1]}".replace("-", "_")

    def checkpoint(self, layer: str, query: str) -> str:
        return f"{self.layer_dir(layer)}/checkpoints/{query}"

    def gold(self) -> GoldTable:
        return GoldTable(self.spark, self.table("gold"), self.gold_changes()).create()

    def prepare(self) -> "Layout":
        """Create every feed folder up front: a stream's sources are fixed at its start."""
        for feed in self.feeds:
            fs.mkdirs(self.spark, self.bronze_feed(feed))
        fs.mkdirs(self.spark, self.table("silver"))
        self.gold()
        return self

    # ------------------------------------------------------------ reads
    def read_zones(self) -> DataFrame:
        return self.spark.read.schema(ZONES).parquet(self.table("zones"))

    def read_bronze(self, feeds=None) -> DataFrame:
        parts = [self.spark.read.schema(BRONZE).parquet(self.bronze_feed(f)) for f in feeds or self.feeds]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_silver(self) -> DataFrame:
        return self.spark.read.schema(SILVER).parquet(self.table("silver"))

    def register(self, database: str = "trips") -> None:
        """Make the layers tables of ``database``, so SQL reads them by name.

        A name that exists is pointed at this chain's data; no data is moved or
        deleted. Bronze is a view over the tables of its feeds, gold one over the folders
        that hold it now. Call it again after a reset, which moves a layer, and to
        show gold's latest rows.
        """
        folder = f"{self.root.rstrip('/')}/catalog"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
        feeds = {f"{TABLE_NAMES['bronze']}_{f}": (BRONZE, self.bronze_feed(f)) for f in self.feeds}
        stored = {TABLE_NAMES["zones"]: (ZONES, self.table("zones")), **feeds,
                  TABLE_NAMES["silver"]: (SILVER, self.table("silver"))}
        for name, (schema, path) in stored.items():
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet LOCATION '{path}'")
            self.spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(f"{database}.{name}")
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in GOLD.fields)
        live = [f"SELECT {', '.join(GOLD_COLUMNS)} FROM parquet.`{folder}`" for folder in self.gold().data_paths()]
        self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{TABLE_NAMES['gold']} AS "
                       + (" UNION ALL ".join(live) or f"SELECT {columns} WHERE false"))
        both = " UNION ALL ".join(f"SELECT * FROM {database}.{name}" for name in feeds)
        self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{TABLE_NAMES['bronze']} AS {both}")

    # ------------------------------------------------------------ reset
    def reset(self, layer: str) -> list[str]:
        """Point ``layer`` and every layer built from it at fresh generations.

        Streams writing these layers must be stopped first; their checkpoints
        live in the old generation and are not reused. Returns the layers reset.
        """
        done = []
        for name in (layer, *DOWNSTREAM[layer]):
            fs.set_pointer(self.spark, self._layer_root(name), "CURRENT", f"gen-{uuid.uuid4().hex[:12]}")
            done.append(name)
        self.prepare()
        return done
