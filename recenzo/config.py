"""Field names, allow-lists and vocabularies of the catalogue export.

Every value here decides results, so the lists are stated plainly, in the
order the cleaning job uses them. Column names are the export labels in
lower case with diacritics removed and every run of other characters turned
into one ``_`` (``AUTORS (100)`` is ``autors_100``).
"""

from __future__ import annotations

# Whole-cell values that mean "missing" when a catalogue export is read
# (the 19 default missing-value markers of the pandas CSV reader).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Raw fields removed before any work: classification, illustrations,
# content type and bibliography.
DROPPED_FIELDS = (
    "udk_080",
    "udk_2_080",
    "ilustracijas_300",
    "satura_veids_336",
    "satura_veids_2_336",
    "bibliografija_504",
)

# The 17 packed MARC fields, in the order they are expanded.
PACKED_FIELDS = (
    "autors_100",
    "raksta_nosaukums_245",
    "prieksmets_temats_650",
    "prieksmets_zanrs_655",
    "recenzetais_izdevums_787",
    "recenzetais_izdevums_500",
    "recenzeta_filma_vai_izrade_630",
    "avota_nosaukums_773",
    "elektroniska_adrese_856",
    "papildraksts_700",
    "papildraksts_2_700",
    "nekontrolets_personas_vards_720",
    "nekontrolets_personas_vards_2_720",
    "nekontrolets_personas_vards_3_720",
    "nekontrolets_personas_vards_4_720",
    "nekontrolets_personas_vards_5_720",
    "prieksmets_institucija_610",
)

# The 50 subfields kept for analysis, in output order, as (field, code).
_PERSON_CODES = ("4", "a", "c", "d")
ANALYSIS_SUBFIELDS = (
    *[("autors_100", c) for c in _PERSON_CODES],
    *[("papildraksts_700", c) for c in _PERSON_CODES],
    *[("papildraksts_2_700", c) for c in _PERSON_CODES],
    ("raksta_nosaukums_245", "a"),
    ("raksta_nosaukums_245", "b"),
    ("raksta_nosaukums_245", "c"),
    ("recenzetais_izdevums_787", "a"),
    ("recenzetais_izdevums_787", "t"),
    ("recenzetais_izdevums_787", "d"),
    ("recenzetais_izdevums_500", "a"),
    ("recenzeta_filma_vai_izrade_630", "a"),
    ("recenzeta_filma_vai_izrade_630", "g"),
    ("recenzeta_filma_vai_izrade_630", "f"),
    ("avota_nosaukums_773", "t"),
    ("avota_nosaukums_773", "g"),
    ("elektroniska_adrese_856", "u"),
    ("prieksmets_temats_650", "a"),
    ("prieksmets_zanrs_655", "a"),
    ("prieksmets_zanrs_655", "x"),
    ("prieksmets_institucija_610", "a"),
    ("prieksmets_institucija_610", "g"),
    *[
        (f"nekontrolets_personas_vards{slot}_720", c)
        for slot in ("", "_2", "_3", "_4", "_5")
        for c in _PERSON_CODES
    ],
)
ANALYSIS_COLUMNS = tuple(f"{field}_{code}" for field, code in ANALYSIS_SUBFIELDS)

# Export labels of the columns this library knows, keyed by column name.
# Pass-through columns are ordered by label, so upper-case labels sort
# before the lower-case ``record_id``.
EXPORT_LABELS = {
    "record_id": "record_id",
    "gads_008": "GADS (008)",
    "udk_080": "UDK (080)",
    "udk_2_080": "UDK - 2 (080)",
    "ilustracijas_300": "ILUSTRĀCIJAS (300)",
    "satura_veids_336": "SATURA VEIDS (336)",
    "satura_veids_2_336": "SATURA VEIDS 2 (336)",
    "bibliografija_504": "BIBLIOGRĀFIJA (504)",
    "autors_100": "AUTORS (100)",
    "papildraksts_700": "PAPILDRAKSTS (700)",
    "papildraksts_2_700": "PAPILDRAKSTS - 2 (700)",
    "raksta_nosaukums_245": "RAKSTA NOSAUKUMS (245)",
    "recenzetais_izdevums_787": "RECENZĒTAIS IZDEVUMS (787)",
    "recenzetais_izdevums_500": "RECENZĒTAIS IZDEVUMS (500)",
    "recenzeta_filma_vai_izrade_630": "RECENZĒTĀ FILMA VAI IZRĀDE (630)",
    "avota_nosaukums_773": "AVOTA NOSAUKUMS (773)",
    "elektroniska_adrese_856": "ELEKTRONISKĀ ADRESE (856)",
    "prieksmets_temats_650": "PRIEKŠMETS - TEMATS (650)",
    "prieksmets_zanrs_655": "PRIEKŠMETS - ŽANRS (655)",
    "prieksmets_institucija_610": "PRIEKŠMETS - INSTITŪCIJA (610)",
    "nekontrolets_personas_vards_720": "NEKONTROLĒTS PERSONAS VĀRDS (720)",
    "nekontrolets_personas_vards_2_720": "NEKONTROLĒTS PERSONAS VĀRDS - 2 (720)",
    "nekontrolets_personas_vards_3_720": "NEKONTROLĒTS PERSONAS VĀRDS - 3 (720)",
    "nekontrolets_personas_vards_4_720": "NEKONTROLĒTS PERSONAS VĀRDS - 4 (720)",
    "nekontrolets_personas_vards_5_720": "NEKONTROLĒTS PERSONAS VĀRDS - 5 (720)",
    "valoda_041": "VALODA (041)",
    "ieraksta_datums_005": "IERAKSTA DATUMS (005)",
    "piezimes_546": "PIEZĪMES (546)",
}

# Columns of the catalogue table as stored, in table order.
CATALOG_COLUMNS = (
    "record_id",
    "gads_008",
    *DROPPED_FIELDS,
    "autors_100",
    "papildraksts_700",
    "papildraksts_2_700",
    "raksta_nosaukums_245",
    "recenzetais_izdevums_787",
    "recenzetais_izdevums_500",
    "recenzeta_filma_vai_izrade_630",
    "avota_nosaukums_773",
    "elektroniska_adrese_856",
    "prieksmets_temats_650",
    "prieksmets_zanrs_655",
    "prieksmets_institucija_610",
    "nekontrolets_personas_vards_720",
    "nekontrolets_personas_vards_2_720",
    "nekontrolets_personas_vards_3_720",
    "nekontrolets_personas_vards_4_720",
    "nekontrolets_personas_vards_5_720",
    "valoda_041",
    "ieraksta_datums_005",
)

# Columns a CSV export may carry beyond the catalogue table.
CSV_EXTRA_COLUMNS = ("piezimes_546",)

# Role codes of the article author that mark a review.
REVIEW_ROLES = ("aut", "rev")

# Lower-case genre fragments that mark a review or a book review (in 655 a),
# and the subdivision fragment for history and criticism (in 655 x).
REVIEW_GENRE_TERMS = ("recenzija", "grāmatu apskati")
HISTORY_CRITICISM_TERM = "vēsture un kritika"

# Reasons given to rejected records, by the first rule they fail.
REASON_ROLE = "Author type not 'aut' or 'rev'"
REASON_GENRE = "Not a review, book review, or history/criticism"

# Institution names replaced by their full form (exact match).
INSTITUTION_ALIASES = {
    "Latvijas Nacionālā opera": "Latvijas Nacionālā opera un balets",
}

# Review type given to every literature genre below.
LITERATURE_TYPE = "Literatūras recenzijas"

# Genre headings (periods removed) that count as literature reviews.
LITERATURE_GENRES = (
    "Grāmatu apskati",
    "Latgaliešu dzeja",
    "Latviešu bērnu dzeja",
    "Krievu dzeja",
    "Latviešu jaunatnes proza",
    "Latviešu fantastiskā proza",
    "Igauņu dzeja",
    "Angļu spiegu romāni",
    "Dāņu romāni",
    "Amerikāņu fantastiskā proza",
    "Zviedru detektīvromāni",
    "Čehu romāni",
    "Latviešu dienasgrāmatu proza",
    "Vācu dzeja",
    "Latviešu zinātniskā fantastika",
    "Somu dzeja",
    "Franču esejas",
    "Katalāņu romāni",
    "Grieķu dzeja",
    "Dienvidafrikāņu romāni (angļu valoda)",
    "Čehu stāsti",
    "Grieķu romāni",
    "Latīņu dzeja",
    "Zviedru jaunatnes proza",
    "Itāliešu esejas",
    "Latviešu skolas proza",
    "Krievu detektīvromāni",
    "Franču detektīvromāni",
    "Austriešu dzeja",
    "Čigānu dzeja",
    "Spāņu dzeja",
    "Armēņu vēsturiskā proza",
    "Katoļu himnas un dziesmas",
    "Franču dzeja",
    "Igauņu romāni",
    "Krievu zinātniskā fantastika",
    "Mīlas dzeja",
    "Bulgāru dzeja",
    "Azerbaidžāņu dzeja",
    "Zviedru bērnu dzeja",
    "Zviedru romāni",
    "Poļu fantastiskā proza",
    "Holandiešu romāni",
    "Latgaliešu bērnu dzeja",
    "Krievu Ziemassvētku stāsti",
    "Igauņu episkā dzeja",
    "Grieķu dzeja, hellēnisma",
    "Franču piedzīvojumu proza",
    "Krievu bērnu dzeja",
    "Čehu dzeja",
    "Latviešu romantiskā proza",
    "Vācu proza",
    "Amerikāņu lugas",
)

# The six review types charted in the trend analysis.
CHARTED_TYPES = (
    "Teātra recenzijas",
    "Literatūras recenzijas",
    "Kinofilmu recenzijas",
    "Mūzikas recenzijas",
    "Izstāžu recenzijas",
    "Operas recenzijas",
)

# The eight person-name columns, in tag order (100, 700, 700-2, five 720s).
PERSON_NAME_COLUMNS = (
    "autors_100_a",
    "papildraksts_700_a",
    "papildraksts_2_700_a",
    "nekontrolets_personas_vards_720_a",
    "nekontrolets_personas_vards_2_720_a",
    "nekontrolets_personas_vards_3_720_a",
    "nekontrolets_personas_vards_4_720_a",
    "nekontrolets_personas_vards_5_720_a",
)

# Derived columns of the clean table, in output order.
DERIVED_COLUMNS = (
    "visas_personas",
    "raksta_nosaukums_245_ab",
    "recenzeta_darba_autors",
    "recenzetais_darbs",
    "publicetajs_vai_institucija",
    "recenzijas_tips",
)

REASON_COLUMN = "filter_reason"
