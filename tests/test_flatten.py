"""Tests for how the position and prediction feeds each handle missing, null and invalid values."""

import json
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buslake.operators.positions import flatten_positions
from buslake.operators.predictions import (
    consolidate,
    flatten_predictions,
    validate_responses,
)
from buslake.operators.screening import accepted
from buslake.session import cached, materialize
from buslake.sources import client
from tests.samples import (
    ABSENT,
    make_api_response,
    make_document,
    make_prediction_entry,
    make_line,
    poll,
    make_stop,
    make_vehicle,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan, collect_rows

NOT_REJECTED = None


def get_reasons_by_case(spark, flatten, cases: dict) -> dict:
    files_df = make_df(
        spark, "position_files", [make_document(name, cases[name][0]) for name in cases]
    )
    reasons = {name: [] for name in cases}
    for name, reason in collect_rows(flatten(files_df), "nome_arquivo", "reason"):
        reasons[name.removesuffix(".parquet")].append(reason)
    return reasons


def make_poll_with_vehicles(*vehicles) -> dict:
    return poll(l=[make_line(vs=list(vehicles))])


def test_position_validation_rules(spark):
    valid_json = json.dumps(poll())
    # The malformed documents are corrupted on purpose.
    cases = {
        "repeated vehicle": (
            make_poll_with_vehicles(make_vehicle(), make_vehicle()),
            [NOT_REJECTED, NOT_REJECTED],
        ),
        "null values": (
            poll(hr=None, l=[make_line(cl=None, vs=[make_vehicle(a=None)])]),
            [NOT_REJECTED],
        ),
        "vehicle key absent": (
            make_poll_with_vehicles(make_vehicle(), make_vehicle(px=ABSENT)),
            [NOT_REJECTED, "missing_key"],
        ),
        "key in other case": (
            make_poll_with_vehicles(make_vehicle(p=ABSENT, P=1)),
            ["missing_key"],
        ),
        "vehicle no object": (
            make_poll_with_vehicles(7, None, [make_vehicle()]),
            ["not_object"] * 3,
        ),
        "unfit number": (
            make_poll_with_vehicles(make_vehicle(p="S/N")),
            ["prefixo_veiculo: not_integer"],
        ),
        "unfit line": (
            poll(l=[make_line(), make_line(sl="x")]),
            [NOT_REJECTED, "sentido_operacao: not_integer"],
        ),
        "unfit hour": (poll(hr="24:00"), ["horario_referencia: not_clock_time"]),
        "no vehicles": (make_poll_with_vehicles(), []),
        "no lines": (poll(l=[]), []),
        "hour absent": (poll(hr=ABSENT), ["bad_structure"]),
        "line key absent": (
            poll(l=[make_line(), make_line(qv=ABSENT)]),
            ["bad_structure"],
        ),
        "vehicles null": (poll(l=[make_line(), make_line(vs=None)]), ["bad_structure"]),
        "line no object": (poll(l=[make_line(), None]), ["bad_structure"]),
        "lines null": (poll(l=None), ["bad_structure"]),
        "root in array": ([poll()], ["bad_structure"]),
        "root null": ("null", ["bad_structure"]),
        "multi-line": (json.dumps(poll(), indent=2) + "\n", [NOT_REJECTED]),
        "cut": (valid_json[:-1], ["bad_json"]),
        "empty": ("", ["bad_json"]),
        "twice": (f"{valid_json},{valid_json}", ["bad_json"]),
        "trailing text": (valid_json + "]}", ["bad_json"]),
        "single quotes": (valid_json.replace('"', "'"), ["bad_json"]),
    }
    expected = {name: reasons for name, (_, reasons) in cases.items()}
    assert get_reasons_by_case(spark, flatten_positions, cases) == expected


def test_prediction_validation_rules(spark):
    def make_body_with_stops(*stops) -> list:
        return [make_prediction_entry(previsoes=list(stops))]

    cases = {
        "all keys absent": ([{"previsoes": [{"vs": [{}]}]}], [NOT_REJECTED]),
        "no vehicles": (
            make_body_with_stops(
                make_stop(), make_stop(vs=[]), make_stop(vs=None), make_stop(vs=ABSENT)
            ),
            [NOT_REJECTED],
        ),
        "stops absent": (
            [make_prediction_entry(), make_prediction_entry(previsoes=ABSENT)],
            [NOT_REJECTED],
        ),
        "unfit time": (
            make_body_with_stops(make_stop(vs=[make_vehicle(t="")])),
            ["horario_chegada: not_clock_time"],
        ),
        "no entries": ([], []),
        "stops null": (
            [make_prediction_entry(), make_prediction_entry(previsoes=None)],
            ["bad_structure"],
        ),
        "stop no object": (make_body_with_stops(make_stop(), None), ["bad_structure"]),
        "vehicle no object": (
            make_body_with_stops(make_stop(vs=[make_vehicle(), 7])),
            ["bad_structure"],
        ),
        "vehicles no array": (
            make_body_with_stops(make_stop(vs=make_vehicle())),
            ["bad_structure"],
        ),
        "root no array": (make_prediction_entry(), ["bad_structure"]),
        "cut": ("[{", ["bad_json"]),
    }
    expected = {name: reasons for name, (_, reasons) in cases.items()}
    assert get_reasons_by_case(spark, flatten_predictions, cases) == expected


def test_predictions_use_entry_line_code_and_add_local_time(spark):
    dst_vehicle = make_vehicle(p="10001", ta="2018-12-01T12:00:00Z")
    body = [
        make_prediction_entry(previsoes=[make_stop(codigo_linha=8, vs=[dst_vehicle])])
    ]
    flattened_df = flatten_predictions(
        make_df(spark, "prediction_files", [make_document("a", body)])
    )
    columns = (
        "codigo_linha",
        "prefixo_veiculo",
        "latitude_parada",
        "horario_localizacao_local",
    )
    assert collect_rows(flattened_df, *columns) == [
        (7, 10001, -23.51, datetime(2018, 12, 1, 10))
    ]


READING_STRATEGY = st.tuples(
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.booleans(),
    st.floats(-90, 90),
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.text(), st.lists(READING_STRATEGY, max_size=4), min_size=8, max_size=12
    )
)
def test_flatten_positions_round_trips_nested_readings(spark, readings_by_sign):
    lines = [
        make_line(
            c=sign, vs=[make_vehicle(p=p, a=a, py=py + 0.0) for p, a, py in readings]
        )
        for sign, readings in readings_by_sign.items()
    ]
    flattened_df = flatten_positions(
        make_df(spark, "position_files", [make_document("a", poll(l=lines))])
    )
    columns = ("letreiro_completo", "prefixo_veiculo", "acessivel", "latitude_veiculo")
    expected = [
        (line["c"], bus["p"], bus["a"], bus["py"])
        for line in lines
        for bus in line["vs"]
    ]
    assert_rows_equal(accepted(flattened_df).select(*columns), expected)


def test_flatten_parses_json_once_without_shuffle_or_python_udf(spark):
    files_df = make_df(spark, "position_files", [make_document("a", poll())])
    for flatten in (flatten_positions, flatten_predictions):
        plan = get_physical_plan(accepted(flatten(files_df)))
        assert len(re.findall(r"from_json\(\S*VariantType", plan)) == 1
        assert "Exchange" not in plan and "Python" not in plan


def test_consolidate_builds_one_document_in_lines_file_order(spark):
    stops = [{"cp": 1, "np": None, "extra": {"x": [None]}, "codigo_linha": 0}]
    responses = [
        make_api_response(n, client.PREDICTIONS, {"ps": stops}, codigo_linha=n)
        for n in (7, 8)
    ]
    attempts_df = make_df(spark, "api_responses", responses).withColumn(
        "file_name", F.lit("poll.json")
    )
    valid_df = accepted(validate_responses(attempts_df, check_vehicles=True))
    lines_df = make_df(
        spark, "row_no bigint, cl bigint", [(900, 8), (2, 8), (300, 7), (301, 9)]
    )
    expected = [
        {"codigo_linha": n, "previsoes": [{**stops[0], "codigo_linha": n}]}
        for n in (8, 7, 8)
    ]

    ((body,),) = collect_rows(consolidate(valid_df, lines_df), "body")
    assert json.loads(body) == expected


def test_keeps_latest_successful_response_and_shuffles_bodies_once(spark):
    responses = [
        make_api_response(n, client.PREDICTIONS, {"ps": [{"cp": n}]}, codigo_linha=7)
        for n in (1, 2, 3)
    ]
    status = F.when(F.col("request_id") == 3, 500).otherwise(200)
    attempts_df = make_df(spark, "api_responses", responses * 2).withColumns(
        {"file_name": F.lit("poll.json"), "http_status": status}
    )
    validated_df = validate_responses(attempts_df, check_vehicles=True)
    lines_df = make_df(spark, "row_no bigint, cl bigint", [(1, 7)])
    assert (
        get_physical_plan(consolidate(accepted(validated_df), lines_df)).count(
            "hashpartitioning"
        )
        == 1
    )

    with cached(validated_df):
        assert (
            collect_rows(validated_df.dropna(subset="reason"), "reason")
            == [("http_error",)] * 2
        )
        polls_df = consolidate(accepted(validated_df), lines_df)
        assert (
            "hashpartitioning"
            not in get_physical_plan(polls_df).partition("InMemory")[0]
        )
        ((body,),) = collect_rows(polls_df, "body")
    assert json.loads(body) == [
        {"codigo_linha": 7, "previsoes": [{"cp": 2, "codigo_linha": 7}]}
    ]


def test_responses_are_parsed_before_shuffle(spark):
    # The later response is deliberately malformed; it still supersedes the valid one.
    bodies = {1: {"ps": [{"cp": 1}]}, 2: {"ps": [1]}}
    responses = [
        make_api_response(n, client.PREDICTIONS, body, codigo_linha=7)
        for n, body in bodies.items()
    ]
    attempts_df = make_df(spark, "api_responses", responses).withColumn(
        "file_name", F.lit("poll.json")
    )
    validated_df = validate_responses(materialize(attempts_df), check_vehicles=True)
    post_shuffle_plan, _, pre_shuffle_plan = get_physical_plan(validated_df).partition(
        "hashpartitioning"
    )
    assert "from_json" in pre_shuffle_plan and "from_json" not in post_shuffle_plan
    assert collect_rows(validated_df, "entry", "reason") == [(None, "bad_structure")]


def test_validation_is_independent_of_session_config(spark):
    session = spark.newSession()
    valid_json = json.dumps(poll())
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    # These suffixes deliberately corrupt the body to try to escape the parser's JSON envelope.
    suffixes = [
        '],"whole":true} junk',
        '],"x":[1',
        "]}} junk",
        ']},"x":{"y":[1',
        ",1",
        "]",
    ]
    cases = {
        "repeated key": (
            valid_json.replace('"p": 1', '"x": 1, "x": 2, "p": 1'),
            [NOT_REJECTED],
        ),
        "no seconds": (
            make_poll_with_vehicles(make_vehicle(ta="2024-10-28T12:00Z")),
            [NOT_REJECTED],
        ),
        "single quotes": (valid_json.replace('"', "'"), ["bad_json"]),
        "not a number": (valid_json.replace("-23.5", "NaN"), ["bad_json"]),
        **{suffix: (valid_json + suffix, ["bad_json"]) for suffix in suffixes},
    }
    actual = get_reasons_by_case(session, flatten_positions, cases)
    assert actual == {name: reasons for name, (_, reasons) in cases.items()}


@pytest.mark.parametrize(
    ("flatten", "whole", "part"),
    [
        (flatten_positions, poll(l=["*"]), make_line(lt0="x" * 2**20)),
        (
            flatten_predictions,
            [make_prediction_entry(previsoes=["*"])],
            make_stop(np="x" * 2**20),
        ),
    ],
    ids=["positions", "predictions"],
)
def test_flattens_all_rows_of_document_over_128_mib(spark, flatten, whole, part):
    prefix, suffix = map(F.lit, json.dumps(whole).split('"*"'))
    repeated_parts = F.array_join(F.array_repeat("body", 135), ",")
    files_df = materialize(make_df(spark, "position_files", [make_document("a", part)]))
    flattened_df = flatten(
        files_df.withColumn("body", F.concat(prefix, repeated_parts, suffix))
    )
    assert (
        collect_rows(flattened_df, "prefixo_veiculo", "reason")
        == [(1, NOT_REJECTED)] * 135
    )
