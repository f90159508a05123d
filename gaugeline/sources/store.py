"""Backend-independent interfaces for storing sites, observations and the catalog."""

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators.catalog import Catalog, named_observations
from gaugeline.operators.merge import Changes
from gaugeline.operators.sites import upsert_site_details


class Snapshot(ABC):
    """A read-only view of a store's tables."""

    spark: SparkSession

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return one of the tables in `STORE_SCHEMAS` by name."""

    @cached_property
    def sites(self) -> DataFrame:
        return self.table("sites")

    @cached_property
    def observations(self) -> DataFrame:
        return self.table("observations")

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.read(self.table)

    @cached_property
    def named_observations(self) -> DataFrame:
        return named_observations(self.observations, self.sites, self.catalog)


class Revision(ABC):
    """A job's write transaction. `before` is the snapshot of the store at the start of the transaction."""

    before: Snapshot

    @abstractmethod
    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, or save a report if `name` is not a store table, and return the written data."""

    @abstractmethod
    def change_observations(self, changes: Changes) -> None:
        """Apply a change set to the observations table."""

    @abstractmethod
    def first_free_site_key(self, with_observations: bool) -> int:
        """Return a site key greater than any in the sites table and, optionally, the observations table."""

    def save_sites(
        self, details: DataFrame, with_observations: bool = True
    ) -> DataFrame:
        """Upsert one site per row of `details`, and return the full sites table as written.

        Unless `with_observations` is false, new sites never reuse a key referenced by orphaned observations.
        """
        next_site_key = self.first_free_site_key(with_observations)
        return self.write(
            "sites", upsert_site_details(self.before.sites, details, next_site_key)
        )


class Store(ABC):
    """A transactional table store that supports one writer at a time."""

    spark: SparkSession

    @abstractmethod
    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current tables."""

    @abstractmethod
    def revise(self) -> AbstractContextManager[Revision]:
        """Open a transaction that commits atomically if the block succeeds and rolls back on error.

        The block is a scratch scope, so only data written through `Revision.write` is readable after it exits.
        """
