import pytest

from quarry.plans import bus as B
from quarry.plans import text as T
from tests.compare import assert_same

ORACLE = [
    (T.word_count, T.WORD_COUNT_SQL),
    (T.word_count_folded, T.WORD_COUNT_FOLDED_SQL),
    (T.vocabulary_listing, T.VOCABULARY_LISTING_SQL),
    (T.top_words, T.TOP_WORDS_SQL),
    (T.count_matching_tokens, T.COUNT_MATCHING_TOKENS_SQL),
    (T.count_overlapping_suffix, T.COUNT_OVERLAPPING_SUFFIX_SQL),
    (T.case_blind_line_search, T.CASE_BLIND_LINE_SEARCH_SQL),
    (B.bus_direct_connections, B.BUS_DIRECT_CONNECTIONS_SQL),
    (B.bus_connections_by_name, B.BUS_CONNECTIONS_BY_NAME_SQL),
    (B.bus_one_hop_reach, B.BUS_ONE_HOP_REACH_SQL),
    (B.bus_first_stops, B.BUS_FIRST_STOPS_SQL),
    (B.bus_stop_service_counts, B.BUS_STOP_SERVICE_COUNTS_SQL),
    (B.bus_hub_in_first_four, B.BUS_HUB_IN_FIRST_FOUR_SQL),
    (B.bus_stops_sorted_by_stop, B.BUS_STOPS_SORTED_BY_STOP_SQL),
    (B.bus_stop_names_pinned, B.BUS_STOP_NAMES_PINNED_SQL),
    (B.bus_stop_name_masks, B.BUS_STOP_NAME_MASKS_SQL),
    (B.stop_name_patterns, B.STOP_NAME_PATTERNS_SQL),
]


@pytest.mark.parametrize("fn,sql", ORACLE, ids=[f.__name__ for f, _ in ORACLE])
@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_matches_sql(spark, request, scale, fn, sql):
    base = request.getfixturevalue(scale)
    assert_same(fn(spark, base), base, sql)
