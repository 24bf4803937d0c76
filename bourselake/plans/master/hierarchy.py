"""Validate referential integrity and load related entities in dependency order."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from bourselake.functions.sql import exprs, comma_join, literal
from bourselake.operators.columns import union_by_name
from bourselake.operators.joins import look_up
from bourselake.operators.keys import get_latest_ids, check_foreign_key
from bourselake.plans.landing.feed import Landing
from bourselake.plans.prices.bars import build_stock_id_lookup
from bourselake.plans.reports import sections
from bourselake.plans.reports.tables import MACRO_COLUMNS, MEETING_COLUMNS
from bourselake.session import run_concurrently
from bourselake.sources.tables import SOURCE_TABLES, STOCK_ATTRIBUTE_COLUMNS
from bourselake.storage.warehouse import Load, Snapshot, Table, Warehouse


class Entity(NamedTuple):
    """An entity's schema and parents; its primary key, and any foreign key to it, is named `NAME_id`."""

    name: str
    columns: Mapping[str, str]
    parents: tuple[str, ...] = ()

    @property
    def table(self) -> Table:
        return Table(f"entity_{self.name}", self.columns)


_STOCK_COLUMNS = {
    name: data_type
    for name, data_type in SOURCE_TABLES["stocks"].items()
    if name != "facts"
}
_CITY_COLUMNS = {
    "city_id": "bigint",
    "city_name": "string",
    "added_at": "timestamp_ntz",
    "country_id": "bigint",
}

COUNTRY = Entity(
    "country",
    {"country_id": "bigint", "country_name": "string", "country_status": "int"},
)
CITY = Entity("city", _CITY_COLUMNS, ("country",))
EXCHANGE = Entity("exchange", SOURCE_TABLES["exchanges"], ("country",))
INDUSTRY = Entity("industry", SOURCE_TABLES["industries"], ("exchange",))
STOCK = Entity("stock", _STOCK_COLUMNS, ("industry",))
STOCK_FACTS_ENTITY = Entity(
    "stock_facts", {"stock_id": "bigint", **STOCK_ATTRIBUTE_COLUMNS}, ("stock",)
)
MACRO_VIEW = Entity("macro_view", MACRO_COLUMNS, ("exchange",))
MEETING = Entity(
    "meeting",
    {**MEETING_COLUMNS, "stock_id": "bigint", "city_id": "bigint"},
    ("stock", "city"),
)

# Each level depends only on earlier levels, so its entities are loaded concurrently.
ENTITY_LEVELS = (
    (COUNTRY,),
    (CITY, EXCHANGE),
    (INDUSTRY,),
    (STOCK,),
    (STOCK_FACTS_ENTITY, MACRO_VIEW, MEETING),
)
ENTITIES = {entity.name: entity for level in ENTITY_LEVELS for entity in level}

REJECTED_ENTITIES = Table(
    "rejected_entities",
    {
        "entity": "string",
        "faults": "array<struct<parent:string,parent_id:bigint,reason:string>>",
        "record": "string",
    },
)


def extract_master_entities(
    places: DataFrame, exchanges: DataFrame, industries: DataFrame, stocks: DataFrame
) -> dict[str, DataFrame]:
    """Extract the six master data entities from their source tables, keyed by entity name."""
    return {
        "country": places.where("place_kind = 'country'").selectExpr(
            "place_id AS country_id",
            "place_name AS country_name",
            "place_status AS country_status",
        ),
        "city": places.where("place_kind = 'city'").selectExpr(
            "place_id AS city_id", "place_name AS city_name", "added_at", "country_id"
        ),
        "exchange": exchanges,
        "industry": industries,
        "stock": stocks,
        "stock_facts": stocks.where("facts IS NOT NULL").selectExpr(
            "stock_id", "facts.*"
        ),
    }


def extract_report_entities(
    landing: Landing, master_dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Extract macro views and meetings from the reports, looking up each meeting's stock by symbol and city by name."""
    section_rows = sections.extract_section_rows(landing)
    city_ids = get_latest_ids(master_dfs["city"], ["city_name AS city"], "city_id")
    meetings = (
        sections.board_meetings(section_rows)
        .transform(
            look_up,
            build_stock_id_lookup(master_dfs["stock"]),
            ["symbol"],
            "left",
            spread_by="file_id",
        )
        .transform(look_up, city_ids, ["city"], "left", spread_by="file_id")
    )
    return {"macro_view": sections.macro_view(section_rows), "meeting": meetings}


def _check_foreign_keys(entity_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a `PARENT_fault` column for each foreign key; violations cascade to all descendant rows."""
    validated: dict[str, DataFrame] = {}
    for name, entity in ENTITIES.items():
        if name in entity_dfs:
            df = entity_dfs[name]
            for parent in entity.parents:
                parent_keys = validated[parent].selectExpr(
                    f"{parent}_id AS parent_id",
                    f"{_has_valid_parents(ENTITIES[parent])} AS accepted",
                )
                df = check_foreign_key(
                    df, f"{parent}_id", parent_keys, f"{parent}_fault"
                )
            validated[name] = df
    return validated


def _has_valid_parents(entity: Entity) -> str:
    return " AND ".join(
        ["true", *(f"{parent}_fault IS NULL" for parent in entity.parents)]
    )


def find_orphans(master_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """List the cities, exchanges, industries and stocks with a missing or rejected ancestor, with the reason."""
    validated = _check_foreign_keys(master_dfs)
    check_results = (
        validated[name].selectExpr(
            f"'{name}' AS entity",
            f"{name}_id AS entity_id",
            f"{parent}_id AS parent_id",
            f"{parent}_fault AS reason",
        )
        for name, _, (parent,) in (CITY, EXCHANGE, INDUSTRY, STOCK)
    )
    return union_by_name(*check_results).where("reason IS NOT NULL")


def _store_entity(load: Load, entity: Entity, rows: DataFrame) -> None:
    errors = comma_join(
        f"struct('{parent}' AS parent, {parent}_id AS parent_id, {parent}_fault AS reason)"
        for parent in entity.parents
    )
    routed = rows.selectExpr(
        "*",
        f"IF({_has_valid_parents(entity)}, '{entity.table.name}', '{REJECTED_ENTITIES.name}') AS table_name",
        f"'{entity.name}' AS entity",
        (
            f"filter(array({errors}), fault -> fault.reason IS NOT NULL) AS faults"
            if errors
            else "NULL AS faults"
        ),
        f"to_json(struct({comma_join(entity.columns)})) AS record",
    )
    load.distribute(routed, (entity.table, REJECTED_ENTITIES))


def load_hierarchy(warehouse: Warehouse, entity_dfs: Mapping[str, DataFrame]) -> None:
    """Overwrite all eight entity tables with the input rows that have valid parents, and quarantine the rest.

    All tables are committed atomically, so readers never see a child without its parent.
    """
    validated = _check_foreign_keys(entity_dfs)
    with warehouse.load() as load:
        for table in (
            REJECTED_ENTITIES,
            *(entity.table for entity in ENTITIES.values()),
        ):
            load.clear(table)
        for level in ENTITY_LEVELS:
            writes = (
                partial(_store_entity, load, entity, validated[entity.name])
                for entity in level
            )
            run_concurrently(load.spark, *writes)


def count_entity_rows(snapshot: Snapshot) -> DataFrame:
    """Count the input, stored and rejected rows per entity."""
    outcomes = union_by_name(
        snapshot.spark.sql(
            f"SELECT explode(array({comma_join(map(literal, ENTITIES))})) AS entity"
        ),
        snapshot.read(REJECTED_ENTITIES).selectExpr("entity", "false AS accepted"),
        *(
            snapshot.read(entity.table).selectExpr(
                f"'{name}' AS entity", "true AS accepted"
            )
            for name, entity in ENTITIES.items()
        ),
    )
    return outcomes.groupBy("entity").agg(
        *exprs(
            "count(accepted) AS offered_rows",
            "count_if(accepted) AS stored_rows",
            "count_if(NOT accepted) AS rejected_rows",
        )
    )
