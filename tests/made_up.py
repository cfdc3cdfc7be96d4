"""Edge-case lake records and raw files. All people, IDs and corrupted lines are synthetic."""

from clientela.feeds import CUSTOMERS, PROFILES, SIGNUPS
from tests.tables import HEADER, DeliveredFile, make_insert_statement

STORED_RECORDS = {
    CUSTOMERS: [
        (
            "1",
            "  aNA maría ",
            "MUÑOZ",
            "ñuñoa",
            " 12.345.678-5 ",
            "1990-05-17",
            " CATÓLICA ",
        ),
        ("001", "Ana María", "Muñoz", "Nunoa", "12345678-5", "17/05/1990", "catolica"),
        ("+2", "ana maría", "muñoz", "ÑUÑOA", "1000005-k", "1990-05-17", None),
        (" 3\t", "Ana Maria", "Munoz", "ñuñoa ", "1000005K", "1990-05-17", "sin_dato"),
        (
            "4",
            "luis",
            "O''Higgins",
            "n\u0303un\u0303oa",
            "12345678-9",
            "1900-01-01",
            "NULL",
        ),
        ("5", "luis", "O''Higgins", "la\xa0 florida", "0-0", "1900-01-01", "  "),
        ("-6", "null", "", None, None, "2031-02-28", "Atea"),
        ("7", "x" * 5_000, "pérez-SOTO", "La Florida", "NULL", "1906-01-01", "atea"),
        ("7", "eva", None, "macul", "", "2023-02-29", "Atea"),
        ("2147483647", "sol", "vera", "macul", "11111111-1", "2016-01-01", "atea"),
        ("-2147483648", "sol", "vega", "macul", "111111111", "2016-01-02", "atea"),
        ("2147483648", "teo", "lagos", "macul", "11111111-1", "1999-1-1", "atea"),
        ("7.0", "teo", "lagos", "macul", None, "1999-01-01 10:30:00", None),
        ("", "teo", "lagos", "", None, "", None),
        *[(None, None, None, None, None, None, None)] * 3,
        *[("C-7", "iván", "rojas", "macul", "1-9", "1850-01-01", "atea")] * 3,
        *[
            ("999", f"cliente {n}", "de paso", "", "0-0", f"202{n}-06-01", "")
            for n in range(6)
        ],
    ],
    PROFILES: [
        ("1", " Premium", "12500.50", " VEGANO ", "35"),
        ("1", "premium", " 12500.5 ", "vegano", "35 min"),
        ("002", "Normal", None, None, None),
        ("3", "", "$120", "sin_dato", "0"),
        ("4", None, "12,50", "Omnívoro", "-1"),
        ("5", None, "0", "", "12.5"),
        ("7", "Normal", "999999999999.99", "OMNIVORO", "20"),
        ("7", None, "-40", "Vegano", "NaN"),
        ("2147483647", "Normal", "1.20E+04", "Vegano", "7"),
        ("404", "Normal", "90", "Vegano", "7"),
        ("x", "Normal", "100", "Vegano", "7"),
        *[(None, None, None, None, None)] * 2,
        *[("999", "Normal", f"{100 + n % 4}", None, "11") for n in range(7)],
    ],
    SIGNUPS: [
        (1, "APP", "AA01", "2025-01-20"),
        (1, "Web ", "AA02", "2025-01-20"),
        (2, None, None, "1980-03-15"),
        (3, "", "AA04", "2026-01-02"),
        (4, "sin_dato", "AA05", "2025-1-5"),
        (-6, "Tótem", "AA06", "2025-02-28 "),
        (404, "totem", "AA07", "not-a-date"),
        (2**31, "app", "AA08", "2025-01-01"),
        *[(None, None, None, None)] * 6,
        *[(999, "Tienda", f"Z{n % 3}", f"202{n % 6}-06-01") for n in range(14)],
    ],
}

_FIRST_DUMP = [
    "-- it's a comment; really",
    "CREATE TABLE clientes (codigo INT, nombre TEXT, apellido TEXT, comuna TEXT,",
    "  rut VARCHAR(16), fecha_nacimiento DATE, religion TEXT);",
    "",
    make_insert_statement(1),
    make_insert_statement("001", "anita"),
    "\xa0\t" + make_insert_statement(2, " O''Hara -- ; "),
    make_insert_statement(3, "sol, luna"),
    make_insert_statement(4).lower(),
    make_insert_statement(5) + " " + make_insert_statement(6),
    "INSERT INTO clientes (nombre , CODIGO) VALUES ('eva', 7), ('x'), (NULL, '');",
    "INSERT INTO clientes",
    "VALUES(8, 'teo', 'paz', 'macul', '1-9', NULL, 'atea');;",
    make_insert_statement("NULL"),
    make_insert_statement("''"),
    "INSERT INTO clientes VALUES (9, 'cut off",
]
_FIRST_SIGNUPS = [
    "1, APP, AA01, 2025-01-20",
    "01,\tAPP,AA01,  2025-01-20",
    "1, Web , AA02, 20-01-2024",
    '2, "Web, móvil", "A\\"B", 2025-02-10',
    "3 , , ,",
    "4;Web;AA04;2025-02-10",
    " \t",
    "404, App, AA05, 2025-03-01, surplus",
    "300000, App",
]
FILES = {
    CUSTOMERS: [
        DeliveredFile("a.sql", 0, _FIRST_DUMP),
        DeliveredFile("a again.sql", 200, _FIRST_DUMP),
        DeliveredFile("a backwards.sql", 0, _FIRST_DUMP[::-1]),
        DeliveredFile(
            "b.sql",
            48.5,
            [
                make_insert_statement(1, "ANA "),
                make_insert_statement(2, "bea"),
                make_insert_statement(300000),
                make_insert_statement(-5),
            ],
        ),
        DeliveredFile("only blank.sql", 100, [" "]),
        *[
            DeliveredFile(
                f"till {n}.sql", n * 30, [make_insert_statement(999, "aab"[n % 3])] * 2
            )
            for n in range(7)
        ],
    ],
    PROFILES: [
        DeliveredFile(
            "a.csv",
            0,
            [HEADER, "1, Premium,12500.50, VEGANO ,35", "002,Normal,,,", HEADER],
        ),
        DeliveredFile(
            "b.csv",
            99,
            ["", f"Nota,{HEADER.upper()},nota,", '"a, \\"b\\"","1","Normal",""'],
        ),
        DeliveredFile(
            "c.csv",
            99.5,
            ["tipo_cliente,codigo_cliente, promedio_compras", "Normal,3,5,6"],
        ),
        DeliveredFile(
            "d.csv",
            120,
            [HEADER, "x;Normal;1", *[f"999,Normal,{n},,11" for n in range(5)]],
        ),
        DeliveredFile("only header.csv", 1, [HEADER]),
        DeliveredFile("only header again.csv", 1, [HEADER]),
        DeliveredFile("only blank.csv", 1, ["", "\t"]),
    ],
    SIGNUPS: [
        DeliveredFile("a.txt", 0.5, _FIRST_SIGNUPS),
        DeliveredFile("a again.txt", 248.25, _FIRST_SIGNUPS),
        DeliveredFile(
            "till.txt",
            108,
            [f"999, Tienda, Z{n % 3}, 2025-06-0{n % 2 + 1}" for n in range(12)],
        ),
    ],
}
