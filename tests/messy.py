"""Generate synthetic source tables covering the edge cases that the schemas allow.

Values are sampled from very small pools, so ties, overlaps, cycles and boundary dates are common.
Malformed strings are intentional. Any non-key value may be null, including array elements.
"""

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal

from careloom.functions.codes import ZERO_GUID
from careloom.plans.facts import MOOD_DIAGNOSIS_SETS, MOOD_DRUG_SETS
from careloom.plans.panels.queries import PARTIAL_TRANSFER_SETTINGS
from careloom.sources.schemas import (
    CHARGE_DIAGNOSIS_COLUMNS,
    PROCEDURE_DIAGNOSIS_COLUMNS,
)

NUM_PERSONS = 400
NUM_ENCOUNTERS = 1500
NUM_PROCEDURES = 1200
NUM_CHARGES = 2000

PROVIDERS = [
    PARTIAL_TRANSFER_SETTINGS.old_provider_id,
    PARTIAL_TRANSFER_SETTINGS.new_provider_id,
    *"abcdefgh",
]
LOCATIONS = [PARTIAL_TRANSFER_SETTINGS.location_id, "l1", "l2", "l3", "l4"]
PAYER_CLASSES = [
    "Medicare FQHC",
    " medicare hmo",
    "Medicare Part B",
    "Medicaid",
    "Safety Net ",
    "Self Pay",
    "sliding fee",
    "Other",
    "",
]
DAYS = (
    "20141201 20150101 20160114 20160115 20160229 20161231 20170101 20170114 20170115 20170116 "
    "20170312 20170401 20170514 20170515 20170630 20170701 20171016 20171017 20171105 20171231 "
    "20180101 20180108 20180114 20180115 20180116 20180130 20180131"
).split()
EDGE_CASE_DAYS = [
    *(
        "",
        " ",
        "",
        "        ",
        " 20170515 ",
        "19000101",
        "99991231",
        "18991231",
        "20170229",
    ),
    *(
        "UNKNOWN",
        "2017011",
        "2017011T",
        "+2017011",
        "2017-1-1",
        "20170115\n",
        "٢٠١٧٠١١٥",
    ),
]
BIRTH_DAYS = [
    "20050101",
    "20050102",
    "19990115",
    "19990116",
    "19960229",
    "19530115",
    "20190101",
]
NUMBERS = [
    *(
        "30",
        "60",
        "90",
        "7.5",
        "1",
        "2",
        "5",
        "17",
        "54",
        "800",
        "45.",
        ".5",
        "+7",
        "-30",
        " 30 ",
    ),
    *(
        "0",
        "0 ",
        " 0",
        "0.0",
        "-0",
        "9999999999",
        "0.0000000001",
        "9999999999.9999999999",
    ),
    *(
        "",
        ".",
        "-",
        "1e2",
        "$5",
        "1,000",
        "ten",
        "12345678901",
        "0.12345678901",
        "5\n",
        "５",
    ),
]
DIAGNOSES = [f"D{number:02d}" for number in range(30)]
SERVICES = [
    "90791",
    "90837X",
    "BHC01",
    "BHC02",
    "99213",
    "99305",
    "9921",
    "85610",
    "80048",
    "80061",
]
NOTE_PIECES = [
    *(
        "<bp>",
        "</bp>",
        "<BP>",
        "</Bp>",
        "<reason>",
        "</reason>",
        "<weight>",
        "</WEIGHT>",
        "Plan:",
    ),
    *(
        "pLAN:",
        "<bp>139/89</bp>",
        "<bp> 140 / 80 </bp>",
        "<bp>120/90</bp>",
        "<bp>1/2</bp>",
    ),
    *(
        "120/80",
        " ",
        "\t",
        "\r\n",
        "\xa0",
        "İ",
        "😀",
        "<reaſon>",
        "<weİght>",
        "text",
        "$1\\",
    ),
]


class _RandomValueGenerator(random.Random):
    """Generate random values, about 5% of which are null."""

    def maybe(self, value):
        return None if self.random() < 0.05 else value

    def pick(self, *values):
        return self.maybe(self.choice(values))

    def miskeyed(self, code: str) -> str:
        return self.choice([code] * 8 + [code.lower(), f" {code}  "])

    def code(self, *codes: str) -> str | None:
        return self.maybe(
            " " if self.random() < 0.03 else self.miskeyed(self.choice(codes))
        )

    def flag(self, common_value: str) -> str | None:
        return self.pick(*[common_value] * 12, "Y", "N")

    def day(self, pool: list[str] = DAYS) -> str | None:
        return self.pick(*(EDGE_CASE_DAYS if self.random() < 0.12 else pool))

    def moment(self, pool: list[str] = DAYS) -> datetime:
        hours = self.choice([0, 2.5, 8, 8, 20, 24])
        offset = timedelta(hours=hours, microseconds=self.choice([0, 0, 0, -1, 1]))
        return datetime.strptime(self.choice(pool), "%Y%m%d") + offset

    def money(self) -> Decimal | None:
        return self.pick(
            *map(Decimal, ["0", "-10.25", "10.25", "10.25", "20", "20", "99999.99"])
        )

    def person(self) -> int:
        return 0 if self.random() < 0.2 else self.randrange(NUM_PERSONS + 20)

    def encounter(self) -> int | None:
        return self.maybe(self.randrange(NUM_ENCOUNTERS + 50))

    def some(self, factory: Callable[[], object], max_size: int) -> list | None:
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))]
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables deterministically from the seed."""
    rng = _RandomValueGenerator(seed)
    encounters = [_generate_encounter(rng, index) for index in range(NUM_ENCOUNTERS)]
    procedures = [_generate_procedure(rng, index) for index in range(NUM_PROCEDURES)]
    return {
        "person": [_generate_person(rng, index) for index in range(NUM_PERSONS)],
        "patient_encounter": encounters,
        "patient_procedure": procedures,
        "charges": rng.with_repeats(
            [_generate_charge(rng, n, procedures) for n in range(NUM_CHARGES)]
        ),
        "patient_medication": [
            _generate_prescription(rng, index) for index in range(1200)
        ],
        "appointments": [_generate_appointment(rng, index) for index in range(1500)],
        "lab_order_tests": rng.with_repeats(
            [_generate_lab_test(rng, n, encounters) for n in range(1500)]
        ),
        "patient_provider": [
            _generate_provider_assignment(rng, index) for index in range(1200)
        ],
        "service_item_mstr": rng.with_repeats(
            [_generate_service_item(rng) for _ in range(150)]
        ),
        "mstr_lists": _generate_master_list_items(rng),
        "code_tables": rng.with_repeats(_generate_code_entries(rng)),
        "dosage_orders": [
            _generate_dosage(rng, dosage_id)
            for dosage_id in [*map(str, range(1, 30)), "custom"]
        ],
    }


def _generate_person(rng: _RandomValueGenerator, person_id: int) -> dict:
    def generate_policy() -> dict:
        return {
            "payer_id": rng.pick(*(f"payer {name}" for name in PAYER_CLASSES), "gone"),
            "policy_eff_date": rng.day(),
            "policy_exp_date": rng.day(),
            "active_ind": rng.flag("Y"),
        }

    def generate_family_info() -> dict:
        incomes = [
            "990",
            "990.01",
            "7610",
            "17820",
            "23760.01",
            "-5",
            "99999999999999999.99",
        ]
        return {
            "family_income": rng.pick(*map(Decimal, incomes)),
            "family_income_interval": rng.code("M", "Y", "W"),
            "family_size_nbr": rng.pick(1, 1, 1, 2, 8, 9, 0, -3, 2**31 - 1, -(2**31)),
            "eff_date": rng.day(DAYS[-7:]),
            "exp_date": rng.day(DAYS[-6:]),
            "refused_to_report_ind": rng.flag("N"),
        }

    def generate_problem() -> dict:
        created_at = rng.maybe(rng.moment())
        return {
            "concept_id": rng.code(*DIAGNOSES),
            "onset_date": rng.day(),
            "create_timestamp": created_at,
        }

    mrn = str(rng.randrange(500))
    return {
        "person_id": person_id,
        "med_rec_nbr": rng.pick(
            *[mrn, mrn.zfill(12)] * 5, "000", "", f"{mrn} ", "9" * 19
        ),
        "first_name": rng.code("ANA", "ÅNA", "BO"),
        "last_name": rng.code("ÑU", "NU", "O'HARE, JR", "LI"),
        "date_of_birth": rng.day(BIRTH_DAYS + BIRTH_DAYS[2:6]),
        "primarycare_prov_id": rng.pick(*PROVIDERS, "gone"),
        "primarycare_prov_name": rng.pick("Stale name"),
        "report_exclude_ind": rng.flag("N"),
        "policies": rng.some(generate_policy, 60 if person_id == 0 else 5),
        "family_info": rng.some(generate_family_info, 3),
        "problems": rng.some(generate_problem, 2),
        "modified_by": rng.pick(7),
        "modify_timestamp": rng.maybe(rng.moment()),
    }


def _generate_encounter(rng: _RandomValueGenerator, encounter_id: int) -> dict:
    def generate_order() -> dict:
        return {
            "act_class": rng.code("REFR"),
            "act_mood": rng.code("ORD"),
            "act_text": rng.code(*["Clinical Psychology"] * 5, "Dental"),
            "ordered": rng.pick(1, 1, 1, 0),
            "ordered_date": rng.day(),
        }

    answers = {
        item: rng.pick(0, 1, 3, 4, 4, 4, 4, 5) for item in ("opt_item_1", "opt_item_2")
    }
    score = rng.pick(rng.code("POSITIVE", "NEGATIVE", "POS"), None)
    return {
        "enc_id": encounter_id,
        "person_id": rng.person(),
        "enc_timestamp": rng.maybe(rng.moment()),
        "location_id": rng.pick(*LOCATIONS, LOCATIONS[0], "gone"),
        "rendering_provider_id": rng.pick(*PROVIDERS, *PROVIDERS[:2] * 8, "gone"),
        "cob1_payer_id": rng.pick(
            *(f"payer {name}" for name in PAYER_CLASSES), ZERO_GUID
        ),
        "billable_ind": rng.pick("Y", "N"),
        "uds_type": rng.code("FQHC", "FQHC", "FQHC", "HOMELESS", "MIGRANT"),
        "uds_year": rng.code("2017", "2017", "2017", "2016"),
        "rep_group": rng.code(*["MED"] * 6, "BH", "DEN", "ANC"),
        "screening": rng.pick({"txt_score": score}, None),
        "red_flag": rng.maybe({"curr_trmt": rng.pick(*[0] * 8, 1, 2)}),
        "phq9": rng.maybe(answers),
        "chart_orders": rng.some(generate_order, 4),
        "note_text": rng.maybe("".join(rng.choices(NOTE_PIECES, k=rng.randint(0, 14)))),
        "create_timestamp": rng.moment(),
    }


def _generate_procedure(rng: _RandomValueGenerator, index: int) -> dict:
    return {
        "uniq_id": f"procedure {index}",
        "person_id": rng.person(),
        "enc_id": rng.encounter(),
        "service_date": rng.day(),
        "service_item_id": rng.code(*SERVICES, "BHC99"),
        **{
            column: rng.code(*DIAGNOSES)
            for column in rng.sample(PROCEDURE_DIAGNOSIS_COLUMNS, 2)
        },
        "amount": rng.money(),
        "delete_ind": rng.flag("N"),
        "create_timestamp": rng.moment([*DAYS, "19500101"]),
    }


def _generate_charge(
    rng: _RandomValueGenerator, charge_id: int, procedures: list[dict]
) -> dict:
    procedure = rng.choice(procedures)
    delay = timedelta(
        days=rng.choice([0, 3, 7, 30]), microseconds=rng.choice([0, 0, -1, 1])
    )
    corrected_id = rng.pick(
        charge_id - 1, charge_id - 1, charge_id + 1, charge_id, 0, -7, *[None] * 12
    )
    return {
        "charge_id": charge_id,
        "person_id": rng.person(),
        "source_id": rng.encounter(),
        "begin_date_of_service": rng.day(),
        "service_item_id": rng.code(
            *SERVICES, "99213", 'a,"b"\r\nc', "\\N", "#\r", "NULL"
        ),
        **{
            column: rng.code(*DIAGNOSES)
            for column in rng.sample(CHARGE_DIAGNOSIS_COLUMNS, 2)
        },
        "amt": rng.money(),
        "link_id": (
            charge_id - 1 if 0 < charge_id < 70 else corrected_id if charge_id else None
        ),
        "emr_uniq_id": rng.pick(
            procedure["uniq_id"], procedure["uniq_id"], "purged", None
        ),
        "create_timestamp": procedure["create_timestamp"] + delay,
    }


def _generate_prescription(rng: _RandomValueGenerator, prescription_id: int) -> dict:
    return {
        "uniq_id": prescription_id,
        "person_id": rng.person() // 4,
        "medid": rng.code("M1", "M2", "M3", "M4"),
        "start_date": rng.day(),
        "poeostrid": rng.maybe(Decimal(rng.randrange(31))),
        "custom_dosage_order_id": rng.pick(*[None, ZERO_GUID] * 6, "custom", "gone"),
        "rx_quanity": rng.pick(*NUMBERS, *NUMBERS[:5] * 6),
        "rx_refills": rng.pick(*NUMBERS, *["0", "1"] * 20),
        "doses_taken": rng.pick(*NUMBERS),
        "doses_due": rng.pick(*NUMBERS),
        "create_timestamp": rng.moment(),
    }


def _generate_appointment(rng: _RandomValueGenerator, appointment_id: int) -> dict:
    return {
        "appt_id": appointment_id,
        "person_id": rng.maybe(rng.person()),
        "appt_date": rng.day(DAYS + DAYS[-7:] * 3),
        "begintime": rng.pick(
            "0000", "0930", "0930", "1200", "2359", "2400", "930", "", "0930\n"
        ),
        "event_id": rng.pick(*["e1", "e2", "e3"] * 4, "gone"),
        "location_id": rng.pick(*LOCATIONS * 3, "gone"),
        "resource_ids": rng.some(lambda: rng.choice(["r1", "r2", "r3", "gone"]), 5),
        "appt_kept_ind": rng.pick("Y", "Y", "N"),
        **{flag: rng.flag("N") for flag in ("delete_ind", "cancel_ind", "resched_ind")},
        "create_timestamp": rng.moment(),
    }


def _generate_lab_test(
    rng: _RandomValueGenerator, order_test_id: int, encounters: list[dict]
) -> dict:
    def generate_diagnosis() -> dict:
        rank = rng.pick(1, 2, 3, -(2**31))
        return {"unique_diag_num": rank, "diagnosis_code_id": rng.code(*DIAGNOSES)}

    encounter = rng.choice(encounters)
    days = [
        *["20180115"] * 6,
        *["20180114"] * 4,
        "20180112",
        "20180109",
        "20180108",
        "20171216",
    ]
    return {
        "order_test_id": order_test_id,
        "order_num": order_test_id // 3,
        "person_id": rng.choice([encounter["person_id"]] * 5 + [rng.person()]),
        "enc_id": rng.pick(*[encounter["enc_id"]] * 20, -1),
        "enc_timestamp": rng.maybe(rng.moment(days)),
        "order_type": rng.code("L"),
        "lab_id": rng.code("1104", "2290", "3270", "3271"),
        "delete_ind": rng.flag("N"),
        "test_code_id": rng.code(*(f"T{n}" for n in range(8)), "NG999125"),
        "collection_time": rng.maybe(rng.moment(days)),
        "charge_id": rng.pick(*[None] * 9, f"stamp {order_test_id}"),
        "diagnoses": rng.some(generate_diagnosis, 7),
    }


def _generate_provider_assignment(rng: _RandomValueGenerator, index: int) -> dict:
    return {
        "pat_provider_id": f"assignment ü{index}",
        "practice_id": rng.pick("0001", "0002"),
        "person_id": rng.person(),
        "provider_id": rng.pick(*PROVIDERS, *PROVIDERS[:1] * 4, "gone"),
        "reason_exp_id": rng.pick("TRANSFER", "REQUEST"),
        "eff_date": rng.day(),
        "exp_date": rng.pick("", " ", rng.day(), rng.day(), rng.day()),
        "ud_pat_prov_nbr": rng.pick(6, 6, 6, 6, 3),
        "created_by": rng.pick(4),
        "modified_by": rng.pick(5),
        "modify_timestamp": rng.maybe(rng.moment()),
    }


def _generate_service_item(rng: _RandomValueGenerator) -> dict:
    return {
        "service_item_id": rng.miskeyed(rng.choice(SERVICES)),
        "service_item_lib_id": rng.miskeyed(rng.choice(["MAIN"] * 5 + ["LEGACY"])),
        "description": rng.pick("Panel", "panel", "Étude", ""),
        "cpt4_code_id": rng.code("C1", "C1", "C2", "UNLISTED"),
        "place_of_service": rng.pick("11", "  ", " 81"),
        "current_price": rng.money(),
        "modifier_1": rng.code("QW", "90", "91", "92"),
        "modifier_2": rng.code("QW", "90", "91", "92"),
        "eff_date": rng.day(DAYS + ["20180115"] * 10),
        "exp_date": rng.day(DAYS + ["20180115", "20991231"] * 10),
        "department": rng.code("BH", *["MED"] * 4, "LAB"),
        "fqhc_enc_ind": rng.pick("Y", "N", "N"),
        "delete_ind": rng.flag("N"),
    }


def _generate_master_list_items(rng: _RandomValueGenerator) -> list[dict]:
    provider_overrides = {
        "e": {"delete_ind": "Y"},
        "f": {"delete_ind": None},
        "g": {"primary_care_ind": "N"},
        "h": {"licensed_ind": None},
    }
    providers = [
        {
            "item_id": item_id,
            "list_type": "provider",
            "description": rng.pick(
                f"Ñandú😀 {item_id} with a name of over thirty letters"
            ),
            "delete_ind": "N",
            "primary_care_ind": "Y",
            "licensed_ind": "Y",
            **provider_overrides.get(item_id, {}),
        }
        for item_id in PROVIDERS
    ]
    locations = [
        {
            "item_id": item_id,
            "list_type": "location",
            "description": rng.pick(
                "Clinic Zed", "Clinic Old Clinic Road", "Annex", "Clinic Å"
            ),
            "location_subgroup": subgroup,
            "place_of_service": rng.code("50", "72"),
        }
        for item_id, subgroup in zip(
            LOCATIONS, ["URBAN", "RURAL", "rural", "SCHOOL", None]
        )
    ]
    payers = [
        {"item_id": f"payer {name}", "list_type": "payer", "financial_class": name}
        for name in PAYER_CLASSES
    ]
    names = {
        "e1": "BH intake",
        "e2": "bh group",
        "e3": " BH",
        "r1": "A",
        "r2": "B",
        "r3": None,
    }
    events = [
        {"item_id": i, "list_type": "event", "description": n} for i, n in names.items()
    ]
    return providers + locations + payers + events


def _generate_code_entries(rng: _RandomValueGenerator) -> list[dict]:
    def make_entry(
        code_type: str, code: str, maps_to: str | None, **fields: str | None
    ) -> dict:
        return {
            "code_type": code_type,
            "code": rng.miskeyed(code),
            "maps_to": maps_to and rng.miskeyed(maps_to),
            "delete_ind": rng.flag("N"),
            **fields,
        }

    billing_codes = [
        *SERVICES[-4:],
        "PANEL1",
        "PANEL2",
        "SOLO",
        "EMPTY",
        "UNKNOWN",
        None,
    ]
    drugs = [("M1", "RX1"), ("M1", "RX2"), ("M2", None)]
    bundles = {
        "PANEL1": SERVICES[-3:],
        "PANEL2": ["85610", "GONE"],
        "SOLO": ["80048"],
        "EMPTY": [],
    }
    return [
        *(
            make_entry(
                "diagnosis",
                code,
                rng.pick("ICD9", "ICD10"),
                description=rng.pick("b", "B", "é"),
            )
            for code in rng.choices(DIAGNOSES, k=70)
        ),
        *(
            make_entry("value_set", code, oid)
            for code, oid in zip(DIAGNOSES, MOOD_DIAGNOSIS_SETS)
        ),
        *(
            make_entry("value_set", code, oid)
            for code, oid in zip(["RX1", "RX2"], MOOD_DRUG_SETS)
        ),
        *(
            make_entry("value_set", code, rng.pick("SAFETY_NET"))
            for code in DIAGNOSES[:20]
        ),
        *(make_entry("drug", medid, code) for medid, code in drugs),
        *(make_entry("cpt4", code, None) for code in ("C1", "C2")),
        *(
            make_entry(
                "lab_test",
                f"T{n}",
                rng.choice(billing_codes),
                order_type="l",
                system_id=f" {lab}",
            )
            for n in [*range(7), 0, 1]
            for lab in ("1104", "2290", "3270", "3271")
        ),
        *(
            make_entry("bundle", name, item)
            for name in bundles
            for item in [None, *bundles[name]]
        ),
    ]


def _generate_dosage(rng: _RandomValueGenerator, dosage_id: str) -> dict:
    def pick_decimal(*values: str) -> Decimal | None:
        return rng.pick(*map(Decimal, values))

    return {
        "dosage_id": dosage_id,
        "frequency_low": pick_decimal(*"11112230", "-1"),
        "interval_low": pick_decimal(*"11112780", "999"),
        "dosage_form_amount_low": pick_decimal(
            *"111120", "0.5", "0.0001", "99999999.9999"
        ),
        "interval_unit_low": rng.code("HOUR", "DAY", "DAY", "WEEK", "WEEKS", "MONTH"),
    }
