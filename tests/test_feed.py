"""Tests for strict JSON message validation. All payloads are synthetic, and most are intentionally invalid."""

from flowcast.operators.feed import validate_messages
from tests.support.tables import make_df, make_message

KEY_FIELDS_JSON = '"stationCode": "0319", "sTime": "20180215 0900"'

VERDICTS = {
    f"{{{KEY_FIELDS_JSON}}}": "good",
    f" \n{{{KEY_FIELDS_JSON}}}\t ": "good",
    f'{{{KEY_FIELDS_JSON}, "selfIn": null, "other": {{"selfIn": "x"}}, "SELFIN": "x"}}': "good",
    f'{{{KEY_FIELDS_JSON}, "selfIn": 9223372036854775807, "selfOut": -9223372036854775808}}': "good",
    f'{{{KEY_FIELDS_JSON}, "selfIn": "x", "selfIn": 1}}': "good",
    f'{{{KEY_FIELDS_JSON}, "other": {{"a": 1, "a": 2}}, "note": "{"x" * 200_000}"}}': "good",
    f'{{{KEY_FIELDS_JSON}, "selfIn": 1, "selfIn": "x"}}': "wrong_type",
    f'{{{KEY_FIELDS_JSON}, "selfIn": 9223372036854775808}}': "wrong_type",
    f'{{{KEY_FIELDS_JSON}, "selfIn": 1{"0" * 60}}}': "wrong_type",
    f'{{{KEY_FIELDS_JSON}, "selfIn": 1e2}}': "wrong_type",
    f'{{{KEY_FIELDS_JSON}, "selfIn": 1.0}}': "wrong_type",
    f'{{{KEY_FIELDS_JSON}, "selfIn": ""}}': "wrong_type",
    f'{{{KEY_FIELDS_JSON}, "selfIn": {{"a": 1, "a": 2}}}}': "wrong_type",
    f'{{{KEY_FIELDS_JSON}, "gateCode": 7}}': "wrong_type",
    f'{{{KEY_FIELDS_JSON}, "sDate": false}}': "wrong_type",
    '{"stationcode": "0319", "sTime": "20180215 0900"}': "no_station",
    f'{{{KEY_FIELDS_JSON}, "stationCode": null}}': "no_station",
    '{"stationCode": "0319"}': "bad_time",
    f'{{{KEY_FIELDS_JSON}, "selfIn": NaN}}': "malformed",
    f'{{{KEY_FIELDS_JSON}, "selfIn": 007}}': "malformed",
    f'{{{KEY_FIELDS_JSON}, "note": "line\nbreak"}}': "malformed",
    f"{{{KEY_FIELDS_JSON},}}": "malformed",
    f"{{{KEY_FIELDS_JSON}}},{{{KEY_FIELDS_JSON}}}": "malformed",
    f"{{{KEY_FIELDS_JSON}}}]": "malformed",
    f"{{{KEY_FIELDS_JSON}}} // comment": "malformed",
    f"{{{KEY_FIELDS_JSON}}}".replace('"', "'"): "malformed",
}


def validate_payloads(spark, payloads):
    feed_df = make_df(
        spark,
        "reading_feed",
        [
            make_message(message_id, 1, payload)
            for message_id, payload in enumerate(payloads)
        ],
    )
    return sorted(validate_messages(feed_df).collect())


def test_assigns_expected_verdict_to_each_payload(spark):
    assert {
        payload: row.verdict
        for payload, row in zip(VERDICTS, validate_payloads(spark, VERDICTS))
    } == VERDICTS


def test_parsing_preserves_field_values(spark):
    payload = r'{"stationCode": "0319 ", "sTime": "20180215 090030", "gateCode": "", "selfIn": 1, "selfIn": -2}'
    (row,) = validate_payloads(spark, [payload])
    assert (row.station_code, row.s_time, row.gate_code) == (
        "0319 ",
        "20180215 090030",
        "",
    )
    assert (row.self_in, row.s_date, row.payload) == (-2, None, None)
