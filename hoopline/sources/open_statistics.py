"""Extract all team and player statistics from a feed, including those not yet in any schema.

Variants do not preserve key order, which is needed to keep the first of two leaves with the same
name. The ``statistics`` objects are therefore extracted from the body as JSON text, and only those
from the latest replies are flattened.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.nested import evaluated_once, deduplicate_by_id
from hoopline.sources.box_layouts import PERSON_FIELDS
from hoopline.sources.box_replies import (
    ROOT_PATHS,
    SIDE_KEYS,
    decode_valid_replies,
    get_latest_replies,
    side_path,
)
from hoopline.sources.box_scores import NESTED_ENDPOINTS, explode_players
from hoopline.sources.documents import (
    ANY_OBJECT_SCHEMA,
    Field,
    is_object,
    result_set,
    text_schema,
    typed_cells,
    typed_fields,
    extract_value,
)

# Headers in a tabular player row that are identifiers rather than statistics.
IDENTIFYING_HEADERS = ("PLAYER_ID", "TEAM_ID", "GAME_ID", "PLAYER_NAME")

_QUOTED_NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_NODES_SCHEMA = "array<struct<statistic: string, kind: string, text: string>>"


def _build_node(name: Column, value: Column, text: Column) -> Column:
    """Build a struct of a JSON value's name, type prefix and text. The text preserves key order."""
    type_prefix = F.substring(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), 1, 6
    )
    return F.struct(
        name.alias("statistic"), type_prefix.alias("kind"), text.alias("text")
    )


def _parse_members(text: Column, prefix: Column) -> Column:
    def build_nodes(json_text: Column) -> Column:
        return F.zip_with(
            F.map_entries(F.from_json(json_text, "map<string, string>")),
            F.map_values(F.from_json(json_text, "map<string, variant>")),
            lambda member, value: _build_node(
                F.concat(prefix, member.key), value, member.value
            ),
        )

    return F.coalesce(evaluated_once(text, build_nodes), F.array())


def _flatten_nodes(nodes: Column) -> Column:
    """Replace each object node with its members, level by level, until only leaves remain."""

    def expand_node(node: Column) -> Column:
        members = _parse_members(node.text, F.concat(node.statistic, F.lit("_")))
        return F.when(node.kind == "OBJECT", members).otherwise(F.array(node))

    def flatten_level(acc: Column, _: Column) -> Column:
        expanded = F.flatten(F.transform(acc, expand_node)).cast(_NODES_SCHEMA)
        return F.when(F.array_contains(acc.kind, "OBJECT"), expanded).otherwise(acc)

    def flatten_all_levels(root_nodes: Column) -> Column:
        max_depth = F.regexp_count(F.array_join(root_nodes.text, ""), F.lit("[{]"))
        return F.reduce(F.array_repeat(F.lit(0), max_depth), root_nodes, flatten_level)

    def parse_leaf(node: Column) -> Column:
        is_string = node.kind == "STRING"
        is_number = node.kind.isin("BIGINT", "DECIMA", "DOUBLE") | (
            is_string & node.text.rlike(_QUOTED_NUMBER_PATTERN)
        )
        return F.struct(
            node.statistic.alias("statistic"),
            F.when(is_number, node.text.try_cast("double")).alias("number_value"),
            F.when(is_string & ~is_number, node.text).alias("text_value"),
        )

    return F.transform(
        deduplicate_by_id(
            evaluated_once(nodes.cast(_NODES_SCHEMA), flatten_all_levels), "statistic"
        ),
        parse_leaf,
    )


def leaves(statistics_json: Column) -> Column:
    """Flatten a JSON object string into its leaves, named by their underscore-joined key paths.

    Numbers, quoted or not, populate ``number_value``; other strings populate ``text_value``.
    """
    return _flatten_nodes(_parse_members(statistics_json, F.lit("")))


def _map_sides(fields_ddl: str, read_side: Callable[[Column, str], Column]) -> Column:
    """Apply ``read_side(side, path)`` to both sides of a nested reply, home first, in one parse."""

    def map_endpoint_sides(endpoint: str) -> Column:
        root_key = ROOT_PATHS[endpoint].removeprefix(".")
        sides_ddl = ", ".join(
            f"{key}: struct<{fields_ddl}>" for key in SIDE_KEYS.values()
        )
        return evaluated_once(
            F.from_json("body", f"{root_key} struct<{sides_ddl}>")[root_key],
            lambda box_score: F.array(
                *[
                    read_side(box_score[SIDE_KEYS[h]], side_path(endpoint, h))
                    for h in SIDE_KEYS
                ]
            ),
        )

    return F.coalesce(
        *[
            F.when(F.col("endpoint") == name, map_endpoint_sides(name))
            for name in NESTED_ENDPOINTS
        ]
    )


def extract_statistics_json() -> Column:
    """Extract both sides' ``statistics`` objects from a nested reply as JSON text, home first."""
    return _map_sides(
        "statistics: string",
        lambda side, path: F.when(is_object(f"{path}.statistics"), side["statistics"]),
    )


def flatten_team_statistics(replies: DataFrame) -> DataFrame:
    """Return one row per game, nested endpoint, side and statistic from the latest valid reply."""
    box_scores = get_latest_replies(
        decode_valid_replies(replies, NESTED_ENDPOINTS, texts=extract_statistics_json())
    )
    sides = box_scores.select(
        "game_id", "endpoint", F.posexplode("texts").alias("position", "text")
    )
    home_flag = (F.col("position") == 0).cast("int").alias("home")
    return sides.select(
        "game_id", "endpoint", home_flag, F.inline(leaves(F.col("text")))
    )


def _parse_nested_players() -> Column:
    players_schema = (
        f"array<{text_schema(PERSON_FIELDS[:1], statistics=ANY_OBJECT_SCHEMA)}>"
    )

    def parse_player(player: Column, player_json: Column) -> Column:
        statistics_json = F.from_json(player_json, "statistics string")["statistics"]
        nodes = _parse_members(
            F.when(player["statistics"].isNotNull(), statistics_json), F.lit("")
        )
        return F.struct(*typed_fields(player, PERSON_FIELDS[:1]), nodes.alias("nodes"))

    def parse_side_players(side: Column, path: str) -> Column:
        players = extract_value(f"{path}.players", players_schema)
        return F.coalesce(F.zip_with(players, side["players"], parse_player), F.array())

    return F.flatten(_map_sides("players: array<string>", parse_side_players))


def _parse_tabular_players() -> Column:
    def parse_rows(table: Column) -> Column:
        def parse_row(cells: Column, row_index: Column) -> Column:
            def parse_cell(header: Column, column_index: Column) -> Column:
                cell = F.get(cells, column_index)
                path = F.format_string(
                    "$.resultSets[0].rowSet[%d][%d]", row_index, column_index
                )
                raw_json = F.call_function("get_json_object", F.col("body"), path)
                object_json = F.when(
                    cell.try_cast(ANY_OBJECT_SCHEMA).isNotNull(), raw_json
                )
                is_first_occurrence = (
                    F.array_position(table["headers"], header) == column_index + 1
                )
                node = _build_node(
                    header, cell, F.coalesce(object_json, cell.try_cast("string"))
                )
                return F.when(
                    is_first_occurrence & ~header.isin(*IDENTIFYING_HEADERS), node
                )

            id_columns = typed_cells(
                table["headers"], cells, [Field("player_id", "PLAYER_ID")]
            )
            nodes = F.array_compact(F.transform(table["headers"], parse_cell))
            return F.struct(*id_columns, nodes.alias("nodes"))

        return F.transform(table["rowSet"], parse_row)

    return F.when(
        F.col("endpoint") == "tabular", evaluated_once(result_set(0), parse_rows)
    )


def flatten_player_statistics(replies: DataFrame) -> DataFrame:
    """Return one row per game, endpoint, player and statistic from the latest valid reply.

    For tabular replies, the statistics are the row's cells, named by their headers.
    """
    players = F.coalesce(_parse_nested_players(), _parse_tabular_players())
    valid_replies = decode_valid_replies(
        replies, [*NESTED_ENDPOINTS, "tabular"], players=players
    )
    box_scores = get_latest_replies(valid_replies, wide=True)
    return explode_players(box_scores, "game_id", "endpoint").select(
        "game_id", "endpoint", "player_id", F.inline(_flatten_nodes(F.col("nodes")))
    )
