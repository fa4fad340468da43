"""Input helpers shared by the query modules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from onefold.model import CUSTOMERS, ENTITIES, INVOICES, PRODUCTS, Entity
from onefold.operators.cleansing import clean
from onefold.operators.frames import repartition_small_input
from onefold.operators.survivorship import Resolution, resolve_duplicates
from onefold.session import map_in_parallel
from onefold.sources.store import TableStore, open_or_clone_store
from onefold.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return read_table(spark, data_dir, entity.source)


def read_cleaned(
    spark: SparkSession, data_dir: str, entity: Entity, fields: Sequence[str] = ()
) -> DataFrame:
    return clean(
        entity, repartition_small_input(raw(spark, data_dir, entity), entity.id), fields
    )


def read_resolved(spark: SparkSession, data_dir: str, entity: Entity) -> Resolution:
    return resolve_duplicates(entity, raw(spark, data_dir, entity))


def resolve_customers_and_products(
    spark: SparkSession, data_dir: str
) -> dict[Entity, Resolution]:
    return map_in_parallel(
        spark,
        lambda entity: read_resolved(spark, data_dir, entity),
        (CUSTOMERS, PRODUCTS),
    )


def read_repointed_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_resolved(spark, data_dir, CUSTOMERS).repoint(
        read_cleaned(spark, data_dir, INVOICES), INVOICES.id
    )


def clone_source(
    spark: SparkSession,
    data_dir: str,
    clone_dir: str,
    entities: Sequence[Entity] = ENTITIES,
) -> TableStore:
    return open_or_clone_store(
        spark, data_dir, clone_dir, [entity.source for entity in entities]
    )


def clone_target(
    spark: SparkSession,
    data_dir: str,
    clone_dir: str,
    entities: Sequence[Entity] = ENTITIES,
) -> TableStore:
    return open_or_clone_store(
        spark, data_dir, clone_dir, [entity.target for entity in entities]
    )
