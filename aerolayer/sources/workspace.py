"""Where jobs keep their outputs: a folder tree under the cluster's shared folder.

The shared folder is the one the session names in ``spark.checkpoint.dir``;
every executor can read and write it, and it survives executor loss.  Jobs
never fall back to a machine-local folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (raises when unset)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return folder.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """Folder layout of one flight warehouse."""

    root: str

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Workspace":
        """The workspace under the shared folder; ``spark.aerolayer.workspace``
        (default ``aerolayer``) names its sub-folder, so separate warehouses
        can share one cluster folder."""
        name = spark.conf.get("spark.aerolayer.workspace", "aerolayer")
        return cls(f"{shared_folder(spark)}/{name}")

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    @property
    def cleaned(self) -> str:
        return self.path("flights", "cleaned")

    @property
    def profile_history(self) -> str:
        return self.path("flights", "profile_history")

    def chart(self, name: str) -> str:
        return self.path("flights", "charts", name)

    def namespace_location(self, namespace: str) -> str:
        return self.path("warehouse", f"{namespace}.db")

    def table_versions(self, namespace: str, table: str) -> str:
        return self.path("warehouse", "versions", namespace, table)

    def state(self, *parts: str) -> str:
        return self.path("state", *parts)
