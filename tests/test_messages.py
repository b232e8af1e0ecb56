"""Tests for message validation, routing, record IDs and replay. Invalid payloads are synthetic."""

import json
import re

from pyspark.sql.functions import concat_ws
from feedwell.operators import messages, records
from feedwell.plans.publishing import build_replay_messages
from feedwell.session import overriding
from tests.support.compare import assert_same_rows
from tests.support.rows import create_df, make_message, make_file_event, to_payload

OID = "0123456789ABCDEF01234567"
DEEP = "[" * 1100 + "]" * 1100
LONG_KEY = "k" * 60_000
EXPECTED_ROUTES = {
    '{"ad_id":"a","campaign_id":null}': "ad_campaign",
    '{"ad_id":"a","campaign_id":"c","transaction_id":"t","customer_id":"u"}': "ad_campaign",
    '{"transaction_id":" ","customer_id":null,"log":"x"}': "transactions",
    ' \n{"log":"costs $5"}\n': "logs",
    '{"\\u006cog":"x"}': "logs",
    f'{{"_id":{{"$oid":"{OID}"}},"log":"x"}}': "logs",
    '{"ad_id":"a"}': "social_data",
    '{"x":{"$nested":1}}': "social_data",
    None: "no_value",
    b'{"log":"\xff"}': "bad_utf8",
    "": "bad_json",
    '{"log":': "bad_json",
    "{'log':'x'}": "bad_json",
    '{"log":"x"} junk': "bad_json",
    '{"log":"x"},{"\\ufdd0\\ufdef":null}] junk': "bad_json",
    '{"log":"x"},{"\\uFDD0z":true}] junk': "bad_json",
    '{"log":"x"},{"\ufdd0z":true}] junk': "bad_json",
    '{"log":"x"},{"log":"y"}': "bad_json",
    f'{{"deep":{DEEP},"log":"x"}}': "logs",
    f'{{"deep":{DEEP}],"log":"x"}}': "bad_json",
    f'{{"{LONG_KEY}":1,"log":"x"}}': "logs",
    f'{{"{LONG_KEY}$":1}}': "dollar_key",
    f'{{"_id":{"[" * 2000}{"]" * 2000}}}': "unreadable_id",
    DEEP: "not_object",
    "[1]": "not_object",
    "null": "not_object",
    "{ }": "empty_object",
    '{"price$":1}': "dollar_key",
    '{"\\u0024":1}': "dollar_key",
    '{"_id":{"$oid":"zz"},"log":"x"}': "bad_oid",
    '{"_id":{"$oid":null},"log":"x"}': "bad_oid",
    f'{{"_id":{{"$oid":{"1" * 24}}},"log":"x"}}': "bad_oid",
}


def topic(spark, values):
    return create_df(
        spark, "topic_messages", [make_message(*entry) for entry in enumerate(values)]
    )


def test_every_message_gets_a_feed_or_a_rejection_reason(spark):
    routed_df = messages.validate_and_route(topic(spark, EXPECTED_ROUTES))
    outcomes_df = routed_df.select("msg_offset", concat_ws("+", "feed", "reason"))
    assert_same_rows(outcomes_df, enumerate(EXPECTED_ROUTES.values()))


def test_decodes_edge_case_file_records_with_default_session_config(spark):
    markers = [
        "1\ufdd0\ufdef2",
        "\ufdd0o1\ufdd0c",
        '"\ufdd0k":\ufdd0e\ufdd0',
        "\\ufdd0",
    ]
    expected_logs = {
        **{
            json.dumps({"log": m}, ensure_ascii=escaped): m
            for m in markers
            for escaped in (0, 1)
        },
        f'{{"deep":{DEEP},"_id":1,"log":"after"}}': "after",
        f'{{"{LONG_KEY}":1,"log":{{"{LONG_KEY}":1.50}}}}': f'{{"{LONG_KEY}":1.50}}',
        f'{{"log":{"7" * 200_000}}}': "7" * 200_000,
        '{"log":"first","log":"last"}': "last",
    }
    file_df = create_df(
        spark,
        "landing_files",
        [make_file_event(1, "a.json", f"[{', '.join(expected_logs)}]")],
    )
    with overriding(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        decoded_df = messages.with_feed_fields(
            messages.filter_accepted(records.parse_file_records(file_df))
        )
        assert_same_rows(decoded_df.select("payload", "log"), expected_logs.items())


def test_assigns_record_ids_and_flags_conflicts(spark):
    source_ids = [{"$oid": OID}, {"$oid": OID.lower()}, OID.lower(), 7, 7]
    values = [
        *({"_id": _id, "log": "x"} for _id in source_ids),
        {"log": "x"},
        {"log": "x"},
    ]
    with_ids_df = messages.with_record_ids(
        messages.filter_accepted(topic(spark, values))
    )
    rows = messages.flag_id_conflicts(with_ids_df).orderBy("msg_offset").collect()
    assert [(row.id_source, row.record_id, row.is_conflict) for row in rows[:5]] == [
        ("oid", OID.lower(), False),
        ("oid", OID.lower(), True),
        ("text", OID.lower(), False),
        ("other", "7", False),
        ("other", "7", False),
    ]
    generated_ids = {row.record_id for row in rows[5:]}
    assert len(generated_ids) == 2 and all(
        re.fullmatch("[0-9a-f]{24}", _id) for _id in generated_ids
    )
