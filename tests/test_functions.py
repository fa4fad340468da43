"""Tests for the column-level cleansing and validation rules. All names and contact details are synthetic."""

from datetime import date

import pytest

from onefold.functions import contacts, dates, phonetics, text
from tests.support import evaluate_rule

CASES = {
    text.tidy: {
        "  Av.   del  Mar 12 ": "Av. del Mar 12",
        " a\r\n　b\t": "a b",
        "  ": None,
        None: None,
    },
    text.strip: {" a  b\n": "a  b", " \t": "", "": "", "a\nb": "a\nb"},
    text.person_name: {
        "  rosa   VERA ": "Rosa Vera",
        "LUZ DE LOS RÍOS Y DEL MAR": "Luz de los Ríos y del Mar",
        "de de la": "De de la",
        "dela lasso yo": "Dela Lasso Yo",
        "O'NEIL PAZ-SOTO": "O'neil Paz-soto",
        "ßeta ǆ 1ABC": "Sseta ǅ 1abc",
        "ΟΔΟΣ": "Οδος",
        "\t": None,
    },
    text.activity_status: dict.fromkeys(
        ["inactivo", " I\t", "0", "False", "no"], "INACTIVO"
    )
    | dict.fromkeys(["activo", "A", "1", "true", "si", "n o", "", None], "ACTIVO"),
    text.invoice_status: {
        " pagada\n": "PAGADA",
        "Vencida": "VENCIDA",
        "pagadas": "EMITIDA",
        None: "EMITIDA",
    },
    contacts.digits: {
        " 017-000.0001 ": "0170000001",
        "１２٣": "１２٣",
        "²x": None,
        "": None,
    },
    contacts.clean_email: {
        "\tROSA.V @X.Example\n": "rosa.v@x.example",
        "á@.b.c": "á@.b.c",
        "a@b.c.": "a@b.c.",
    }
    | dict.fromkeys(
        ["ax.example", "a@x", "a@.x", "a@x.", "@x.y", "a@b@c.d", "a b@x.y", "", None]
    ),
    contacts.screening_document: {" Ab-1.2 ": "ab12", "1\t": "1\t", " -.": None},
    contacts.screening_email: {
        " A @@B.c": "a@@b.c",
        "@@...": "@@...",
        "a@\n.c": "a@\n.c",
        "a.b@c": None,
        "a@.c": None,
    },
    contacts.screening_phone: {
        "+(099) 000-00.01": "0990000001",
        "099000000": None,
        "0990000001\n": None,
    },
    contacts.is_mistyped_email: {
        "a@b.c": False,
        "a@b.c ": True,
        "a@b": True,
        None: True,
    },
    contacts.is_mistyped_phone: {
        "(099) 000-0001": False,
        "099.000.0001": True,
        None: True,
    },
    contacts.is_mistyped_document: {
        "abcde-𐐨 1234": False,
        "123456789": True,
        None: True,
    },
    dates.parse_date: dict.fromkeys(
        ["1995-04-02", "2/4/1995", " 1995/4/02\n"], date(1995, 4, 2)
    )
    | {
        "0001-01-01": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
        "29/02/2000": date(2000, 2, 29),
    }
    | dict.fromkeys(
        [
            "29/02/1900",
            "0000-01-01",
            "02/04/95",
            "02-04-1995",
            "1995-04/02",
            "1995-04-02 00:00",
            "1995",
        ]
    )
    | dict.fromkeys(
        [
            "12-Abr-1995",
            "１９９５-04-02",
            "11995-04-02",
            "x\n1995-04-02",
            "sin fecha",
            "",
            None,
        ]
    ),
    dates.says_no_date: {
        " Sin Fecha\t": True,
        "N/A": True,
        " ": True,
        None: True,
        "sin  fecha": False,
    },
    phonetics.sound_code: {
        " robert": "R163",
        "Ashcraft": "A261",
        "Pfister": "P236",
        "an na": "A550",
        "tét": "T300",
    }
    | dict.fromkeys(["Ána", "1a", " ", "\tana"]),
}


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_values(spark, rule):
    assert evaluate_rule(spark, rule, CASES[rule]) == CASES[rule]


@pytest.mark.parametrize(
    "rule",
    [
        text.tidy,
        text.activity_status,
        text.invoice_status,
        contacts.digits,
        contacts.clean_email,
    ],
)
def test_cleaning_is_idempotent(spark, rule):
    inputs = {value for cases in CASES.values() for value in cases}
    assert evaluate_rule(
        spark, lambda column: rule(rule(column)), inputs
    ) == evaluate_rule(spark, rule, inputs)


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_rules_handle_very_long_strings(spark, rule):
    """A regex with catastrophic backtracking or deep recursion would hang or overflow the stack on these inputs."""
    size = 300_000
    inputs = [
        "a" + " " * size + "b",
        " " * size,
        "a@" * size,
        "a@" + "." * size + "@",
        "1" * size + "x",
        "de " * size,
    ]
    assert len(evaluate_rule(spark, rule, inputs)) == len(inputs)
