"""A small synthetic lab dataset shared by the batch and streaming tests."""

from datetime import datetime

COMMERCIAL, MEDICARE, NO_PAYER, NOWHERE = range(4)

BUNDLES = {
    "TRIO": ["WAIVED", "85610", "PLAIN"],
    "SOLO": ["PLAIN"],
    "GAPPY": ["PLAIN", "UNPRICED"],
    "EMPTY": [],
}

DEFAULT_LAB_TEST = {
    "person_id": 1,
    "enc_id": COMMERCIAL,
    "enc_timestamp": datetime(2018, 1, 15, 9),
    "collection_time": datetime(2018, 1, 15, 10),
    "order_type": "L",
    "lab_id": "1104",
    "test_code_id": "PLAIN",
    "delete_ind": "N",
}


def make_price_row(service: str, amount: int | None, **changes: str | None) -> dict:
    """Build a service price row that is active by default, with ``changes`` as field overrides."""
    catalog_fields = {
        "service_item_lib_id": "MAIN",
        "cpt4_code_id": "80000",
        "place_of_service": "  ",
    }
    validity_fields = {"eff_date": "", "exp_date": "20991231", "delete_ind": "N"}
    return (
        {"service_item_id": service, "current_price": amount}
        | catalog_fields
        | validity_fields
        | changes
    )


def make_lab_tables(test_overrides: list[dict]) -> dict[str, list[dict]]:
    """Build the source tables for lab tests, each given as overrides of ``DEFAULT_LAB_TEST``.

    Every test code maps to the service or bundle of the same name, at every lab.
    """
    crosswalk = [
        {"code_type": "lab_test", "code": code, "maps_to": code, "order_type": "L"}
        | {"system_id": lab_id, "delete_ind": "N"}
        for code in ("PLAIN", "WAIVED", "NG999125", *BUNDLES)
        for lab_id in ("1104", "2290", "3270", "3271")
    ]
    bundles = [
        {"code_type": "bundle", "code": name, "maps_to": member}
        for name, members in BUNDLES.items()
        for member in (None, *members)
    ]
    reference_codes = [
        {"code_type": "cpt4", "code": "80000"},
        {"code_type": "diagnosis", "code": "D5", "maps_to": "icd10", "delete_ind": "N"},
    ]
    base_encounter = {
        "person_id": 1,
        "location_id": "east",
        "billable_ind": "N",
        "note_text": "kept as is",
    }
    return {
        "lab_order_tests": [
            {"order_test_id": test_id, "order_num": test_id}
            | DEFAULT_LAB_TEST
            | overrides
            for test_id, overrides in enumerate(test_overrides)
        ],
        "person": [{"person_id": 1}, {"person_id": 2}],
        "patient_encounter": [
            base_encounter | {"enc_id": COMMERCIAL, "cob1_payer_id": "private"},
            base_encounter | {"enc_id": MEDICARE, "cob1_payer_id": "part b"},
            base_encounter | {"enc_id": NO_PAYER},
            {"enc_id": NOWHERE, "person_id": 1},
        ],
        "mstr_lists": [
            {"item_id": "private", "financial_class": "Commercial"},
            {"item_id": "part b", "financial_class": "Medicare Part B"},
            {"item_id": "east", "place_of_service": "50"},
        ],
        "service_item_mstr": [
            make_price_row("PLAIN", 10),
            make_price_row("85610", 5),
            make_price_row("WAIVED", 8, modifier_2="qw"),
        ],
        "code_tables": crosswalk + bundles + reference_codes,
    }
