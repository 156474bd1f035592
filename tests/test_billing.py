"""Tests for charge loading, correction chains, approximate percentiles and anomaly detection."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime
from decimal import Decimal

import pytest

from careloom.plans.billing import loading
from careloom.plans.billing.anomalies import (
    rank_billing_anomalies,
    rank_contractor_anomalies,
)
from careloom.plans.billing.audits import chain_balances
from careloom.plans.billing.queries import approx_charge_percentiles
from careloom.plans.billing.sql import SORTED_AMOUNTS_AND_LAGS
from careloom.plans.billing.totals import percentiles_by_service
from careloom.sources.schemas import SCHEMAS
from tests.building import collect_by_key, collect_sorted_rows
from tests.comparing import connect_duckdb, data_folder

CHARGES_CSV_HEADER = ",".join(SCHEMAS["charges"].names)


def line(charge_id, day="20170301", service="99213", amount="10.50") -> str:
    return f'{charge_id},7,,{day},{service}, f32 ,"",,F32,{amount},,,2017-03-12 02:30:00.000001'


def load(
    warehouse,
    input_dir,
    *lines: str,
    header: str = CHARGES_CSV_HEADER,
    line_end: str = "\n",
) -> None:
    input_dir.mkdir(exist_ok=True)
    (input_dir / "charges.csv").write_text(
        line_end.join([header, *lines, ""]), newline=""
    )
    loading.load_charge_files(str(input_dir), warehouse, line_end=line_end)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_valid_rows_are_cast_and_duplicates_counted(warehouse, tmp_path, line_end):
    load(warehouse, tmp_path / "in", *[line(1, amount="-0.01")] * 2, line_end=line_end)
    created_at = datetime(2017, 3, 12, 2, 30, 0, 1)
    assert collect_sorted_rows(warehouse.read(loading.LOADED)) == [
        (
            1,
            7,
            date(2017, 3, 1),
            "99213",
            "F32|F32",
            Decimal("-0.01"),
            None,
            created_at,
            2,
        )
    ]


def test_invalid_rows_are_quarantined_until_corrected(warehouse, tmp_path):
    def collect_stored_charges():
        return collect_sorted_rows(
            loading.read_stored_charges(warehouse),
            "charge_id",
            "reject_reason",
            "copies",
        )

    # These malformed lines are synthetic.
    lines = [
        line("one"),
        line(1),
        line(2, day=" ", service=""),
        line(3, day="20170231"),
        line(4, service='""', amount=""),
        line(5, amount=""),
        line(6, amount="ten"),
        "7,7,cut short",
    ]
    reasons = [
        None,
        "missing_date",
        "bad_date",
        "missing_service",
        "missing_amount",
        "bad_value",
    ]
    expected = [(None, "bad_value", 1)]
    expected += [
        (n, reason, 1) for n, reason in enumerate([*reasons, "damaged_line"], 1)
    ]
    for _ in range(2):
        load(warehouse, tmp_path / "first load", *lines)
        assert collect_stored_charges() == expected
    raw_df = warehouse.read(loading.QUARANTINE).select("raw.*")
    assert (
        collect_by_key(raw_df, "charge_id", "begin_date_of_service")["3"] == "20170231"
    )

    load(warehouse, tmp_path / "second", line(3), line(1, day="junk"))
    expected[3] = (3, None, 1)
    assert collect_stored_charges() == expected


def test_conflicting_rows_with_same_id_are_all_quarantined(warehouse, tmp_path):
    load(warehouse, tmp_path / "in", line(1), line(1), line(1, amount="99"), line(2))
    assert collect_sorted_rows(
        loading.read_stored_charges(warehouse), "charge_id", "reject_reason", "copies"
    ) == [
        (1, "conflicting_rows", 1),
        (1, "conflicting_rows", 2),
        (2, None, 1),
    ]


@pytest.mark.parametrize(
    "header",
    [
        CHARGES_CSV_HEADER.replace(",amt", ""),
        CHARGES_CSV_HEADER.replace("amt", "amount"),
    ],
)
def test_load_fails_when_header_is_missing_schema_column(warehouse, tmp_path, header):
    with pytest.raises(Exception, match="CSV header"):
        load(warehouse, tmp_path / "in", line(1), header=header)
    assert not warehouse.holds(loading.LOADED)


def test_chain_balances_handle_branches_broken_links_and_cycles(chart_of):
    branching = {1: None, 2: 1, 3: 1, 4: 3}
    broken = {20: 99, 21: 20, 22: 99}
    uncorrected = {10: None}
    cyclic = {30: 31, 31: 30, 32: 30, 40: 40}
    links = branching | broken | uncorrected | cyclic
    charges = [
        {"charge_id": n, "link_id": link_id, "amt": None if n == 2 else n}
        | {"create_timestamp": datetime(2017, 1, 2 if n == 20 else 1)}
        for n, link_id in links.items()
    ]
    assert collect_sorted_rows(chain_balances(chart_of(charges=charges * 2))) == [
        (1, False, 4, 2, 8, 4),
        (20, True, 2, 1, 41, 20),
        (22, True, 1, 0, 22, 22),
    ]


@pytest.mark.parametrize("tables", ["shared", "messy"])
def test_approx_percentiles_are_input_values_within_rank_tolerance(
    spark, messy_folder, tables
):
    data_dir = messy_folder if tables == "messy" else data_folder("sf0.1")
    groups = connect_duckdb(data_dir).sql(SORTED_AMOUNTS_AND_LAGS).fetchall()
    estimates = {
        row.service_item_id: row
        for row in approx_charge_percentiles(spark, data_dir).collect()
    }
    expected_counts = {service: len(amounts) for service, amounts, _ in groups}
    assert {
        service: row.charges for service, row in estimates.items()
    } == expected_counts
    for service, amounts, lags in groups:
        for metric, values in (("amount", amounts), ("lag", lags)):
            for percentile in (50, 95):
                estimate = estimates[service][f"{metric}_p{percentile}"]
                tolerance = len(values) / 100 + 1
                min_rank = bisect_left(values, estimate) + 1
                max_rank = bisect_right(values, estimate)
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance
                    <= len(values) * percentile / 100
                    <= max_rank + tolerance
                )


def test_injected_anomalies_rank_highest(chart_of):
    """Inject three anomalous providers and one outlier amount among 30 similar providers."""
    rng = random.Random(5)
    anomaly_by_provider = {"p0": "amount_band", "p1": "diagnosis", "p2": "correction"}
    charges, encounters = [], []
    for n in range(9000):
        provider, service = f"p{n % 30}", rng.randrange(3)
        anomaly = anomaly_by_provider.get(provider) if rng.random() < 0.2 else None
        diagnosis = (
            f"X{rng.randrange(40)}" if anomaly == "diagnosis" else f"D{service}{n % 7}"
        )
        amount = 50 * (service + 1) * (3 if anomaly == "amount_band" else 1)
        encounters.append({"enc_id": n, "rendering_provider_id": provider})
        charges.append(
            {"charge_id": n, "source_id": n, "service_item_id": f"S{service}"}
            | {"icd9cm_code_id": diagnosis, "amt": 50_000 if n == 4_444 else amount}
        )
        if anomaly == "correction" or rng.random() < 0.03:
            charges.append({"charge_id": -n - 1, "link_id": n})
    charges.append({"charge_id": 10_000, "service_item_id": "billed only once"})

    ranking_df = rank_billing_anomalies(
        chart_of(charges=charges + charges[:50], patient_encounter=encounters)
    )
    providers = collect_sorted_rows(
        ranking_df.filter("subject = 'provider'"),
        "rank",
        "provider_id",
        "reason",
        "score",
    )
    assert {
        provider: reason for _, provider, reason, _ in providers[:3]
    } == anomaly_by_provider
    assert [row[0] for row in providers] == list(range(1, 31))
    assert providers[3][3] < 3 < providers[2][3]
    flagged_charges = collect_sorted_rows(
        ranking_df.filter("subject = 'charge'"),
        "rank",
        "charge_id",
        "reason",
        "provider_id",
    )
    assert (4_444, "amount_band") in [row[1:3] for row in flagged_charges[:10]]
    assert {
        row[3] for row in flagged_charges if row[1] != 4_444
    } <= anomaly_by_provider.keys()


def test_anomalous_diagnosis_is_flagged_in_any_diagnosis_column(chart_of):
    base_charge = {
        "service_item_id": "S",
        "icd9cm_code_id": "A",
        "icd9cm_code_id_2": "B",
        "amt": 9,
    }
    variants = [
        {"icd9cm_code_id_3": " x3"},
        {"icd9cm_code_id_4": "X4"},
        {"icd9cm_code_id_3": "a"},
    ]
    charges = [
        base_charge | overrides | {"charge_id": n}
        for n, overrides in enumerate(variants + [{}] * 500)
    ]
    flagged_df = rank_billing_anomalies(chart_of(charges=charges))
    assert collect_by_key(flagged_df, "charge_id", "diagnosis", "reason") == {
        0: ("X3", "diagnosis"),
        1: ("X4", "diagnosis"),
    }


def test_frequently_overbilling_contractor_ranks_first(chart_of):
    charges = [
        {
            "charge_id": n,
            "contractor_id": n % 20,
            "service_item_id": "MRI",
            "icd9cm_code_id": "A",
        }
        | {"amt": 900 if n % 200 == 7 else 300}
        for n in range(2000)
    ]
    ranking_df = rank_contractor_anomalies(
        chart_of(contractor_charges=charges + charges[:30])
    )
    assert collect_sorted_rows(
        ranking_df.filter("rank = 1"), "subject", "contractor_id", "unusual_charges"
    ) == [
        ("charge", 7, 1),
        ("provider", 7, 10),
    ]


def test_percentiles_preserve_amounts_exceeding_double_precision(chart_of):
    large_amount = Decimal("12345678901234567.89")
    cent = Decimal("0.01")
    amounts_by_service = {
        "LONE": [large_amount],
        "LARGEST": [Decimal("99999999999999999.99")],
        "CLOSE": [large_amount + n * cent for n in range(100)],
        "MIXED": [Decimal("9999999999999.99")] * 60 + [large_amount] * 40,
    }
    rows = [
        (service, amount)
        for service, amounts in amounts_by_service.items()
        for amount in amounts
    ]
    charges = [
        {"charge_id": n, "service_item_id": service, "amt": amount}
        | {"begin_date_of_service": "20170101"}
        for n, (service, amount) in enumerate(rows)
    ]
    percentiles_df = percentiles_by_service(chart_of(charges=charges))
    assert collect_by_key(
        percentiles_df, "service_item_id", "amount_p50", "amount_p95"
    ) == {
        service: (amounts[len(amounts) * 49 // 100], amounts[len(amounts) * 94 // 100])
        for service, amounts in amounts_by_service.items()
    }
