"""Eight hand-made catalogue records (invented for the tests) and their expected results."""

from __future__ import annotations

from recenzo import config

BOOK_NOTE = "$$aRec. par: {Ozola, Ieva.} Zaļā sala : romāns / Ieva Ozola. Rīga : Bura, 2019"

RECORDS = {
    1: {
        "autors_100": "$$aKalns, Jānis,$$d1970-$$4aut",
        "raksta_nosaukums_245": "$$aCeļš uz salu :$$b[par romānu] /$$cJānis Kalns.",
        "recenzetais_izdevums_500": BOOK_NOTE,
        "prieksmets_zanrs_655": "$$aGrāmatu apskati.",
    },
    2: {
        "autors_100": "$$aKalns, Jānis,$$d1970-$$4aut",
        "raksta_nosaukums_245": "$$aCeļš uz salu :$$b[par romānu] /$$cJānis Kalns.",
        "recenzetais_izdevums_500": BOOK_NOTE,
        "prieksmets_zanrs_655": "$$aGrāmatu apskati.",
        "recenzetais_izdevums_787": "$$aLiepa, Anna.$$tUpe : stāsti$$dCēsis : Osta, 2018",
    },
    3: {
        "autors_100": "$$aLiepa, Anna$$4rev",
        "papildraksts_700": "$$aKalns, Jānis",
        "nekontrolets_personas_vards_720": "$$aLiepa, Anna",
        "raksta_nosaukums_245": '$$aVakars :$$bopera "Sala" (režisore Ieva Ozola)',
        "prieksmets_institucija_610": "$$aLatvijas Nacionālā opera.",
        "prieksmets_zanrs_655": "$$aOperas recenzijas.",
    },
    4: {
        "autors_100": "$$4aut",
        "raksta_nosaukums_245": "$$aKadri /",
        "recenzeta_filma_vai_izrade_630": "$$aUpe: otrā daļa$$gfilma",
        "prieksmets_zanrs_655": "$$aKinofilmu recenzijas.",
    },
    5: {"autors_100": "$$4aut", "prieksmets_zanrs_655": "$$xVēsture un kritika."},
    6: {"autors_100": "$$aKalns, Jānis$$4aut$$4trl", "prieksmets_zanrs_655": "$$aTeātra recenzijas."},
    7: {"prieksmets_zanrs_655": "$$aIntervijas."},
    8: {
        "autors_100": "$$4aut",
        "prieksmets_temats_650": "$$aTeātra iestudējumi",
        "prieksmets_zanrs_655": "$$aIntervijas.",
    },
}

# record -> (persons, 245_a, 245_ab, work author, work, publisher, type)
EXPECTED_CLEAN = {
    1: (["Jānis Kalns"], "Ceļš uz salu", "Ceļš uz salu : [par romānu] /", "Ieva Ozola", "Zaļā sala", "Bura",
        "Literatūras recenzijas"),
    2: (["Jānis Kalns"], "Ceļš uz salu", "Ceļš uz salu : [par romānu] /", "Anna. Liepa", "Upe", "Osta",
        "Literatūras recenzijas"),
    3: (["Anna Liepa", "Jānis Kalns", "Anna Liepa"], "Vakars", 'Vakars : opera "Sala" (režisore Ieva Ozola)',
        "Ieva Ozola", "Sala", "Latvijas Nacionālā opera un balets", "Operas recenzijas"),
    4: ([], "Kadri", "Kadri / ", None, "Upe", None, "Kinofilmu recenzijas"),
    5: ([], "", " ", None, None, None, None),
}

EXPECTED_REJECTS = {6: config.REASON_ROLE, 7: config.REASON_ROLE, 8: config.REASON_GENRE}


def catalog_rows() -> list[dict]:
    rows = []
    for rid, fields in RECORDS.items():
        row = {c: None for c in config.CATALOG_COLUMNS}
        row.update(fields)
        row["record_id"] = rid
        row["gads_008"] = "2019"
        rows.append(row)
    return rows


def catalog_df(spark):
    schema = ", ".join(f"`{c}` {'bigint' if c == 'record_id' else 'string'}" for c in config.CATALOG_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in config.CATALOG_COLUMNS) for r in catalog_rows()], schema)
