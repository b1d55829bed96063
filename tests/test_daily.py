import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hoopline.plans.daily import STAGES
from hoopline.queries.daily import FULL_DAILY_RUN_SQL
from hoopline.scratch import materialize
from hoopline.sources import box_scores
from hoopline.sources.box_replies import validate_replies_for_games

RESPONSES_FILE = "box_replies.parquet"


@pytest.mark.parametrize("content", [box_scores.wide_content, box_scores.side_content])
def test_preparsed_and_raw_responses_produce_same_rows(odd, content):
    parsed_df = materialize(box_scores.validate_nested_replies(odd.box_replies))
    assert parsed_df.filter("verdict = 'valid' AND body IS NOT NULL").isEmpty()
    games_df = materialize(
        odd.game_log.select("game_id").filter("crc32(game_id) % 2 = 0").distinct()
    )
    rows_from_raw, rows_from_parsed = (
        validate_replies_for_games(
            games_df, responses_df, box_scores.NESTED_ENDPOINTS, **content()
        ).collect()
        for responses_df in (odd.box_replies, parsed_df)
    )
    assert rows_from_raw and sorted(map(str, rows_from_parsed)) == sorted(
        map(str, rows_from_raw)
    )
