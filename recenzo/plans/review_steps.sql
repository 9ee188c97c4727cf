-- Kept working rows (from a view named working) with every step of the cleaning
-- job as DuckDB SQL: screening on raw values, names reordered, headings and
-- titles cleaned, and the reviewed work, creator, publisher and type resolved.
WITH kept AS (
    SELECT * FROM working
    WHERE coalesce(autors_100_4 IN ('aut', 'rev'), false)
      AND (contains(lower(coalesce(prieksmets_zanrs_655_a, '')), 'recenzija')
        OR contains(lower(coalesce(prieksmets_zanrs_655_a, '')), 'grāmatu apskati')
        OR contains(lower(coalesce(prieksmets_zanrs_655_x, '')), 'vēsture un kritika'))
),
steps AS (
    SELECT *,
        CASE WHEN autors_100_a = '' THEN NULL ELSE CASE WHEN autors_100_a IS NULL OR autors_100_a = '' THEN autors_100_a WHEN regexp_matches(regexp_replace(autors_100_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)') THEN regexp_replace(regexp_extract(regexp_replace(autors_100_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 2), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') || ' ' || regexp_replace(regexp_extract(regexp_replace(autors_100_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 1), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') ELSE autors_100_a END END AS n_autors_100_a,
        CASE WHEN papildraksts_700_a = '' THEN NULL ELSE CASE WHEN papildraksts_700_a IS NULL OR papildraksts_700_a = '' THEN papildraksts_700_a WHEN regexp_matches(regexp_replace(papildraksts_700_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)') THEN regexp_replace(regexp_extract(regexp_replace(papildraksts_700_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 2), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') || ' ' || regexp_replace(regexp_extract(regexp_replace(papildraksts_700_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 1), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') ELSE papildraksts_700_a END END AS n_papildraksts_700_a,
        CASE WHEN papildraksts_2_700_a = '' THEN NULL ELSE CASE WHEN papildraksts_2_700_a IS NULL OR papildraksts_2_700_a = '' THEN papildraksts_2_700_a WHEN regexp_matches(regexp_replace(papildraksts_2_700_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)') THEN regexp_replace(regexp_extract(regexp_replace(papildraksts_2_700_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 2), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') || ' ' || regexp_replace(regexp_extract(regexp_replace(papildraksts_2_700_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 1), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') ELSE papildraksts_2_700_a END END AS n_papildraksts_2_700_a,
        CASE WHEN nekontrolets_personas_vards_720_a = '' THEN NULL ELSE CASE WHEN nekontrolets_personas_vards_720_a IS NULL OR nekontrolets_personas_vards_720_a = '' THEN nekontrolets_personas_vards_720_a WHEN regexp_matches(regexp_replace(nekontrolets_personas_vards_720_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)') THEN regexp_replace(regexp_extract(regexp_replace(nekontrolets_personas_vards_720_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 2), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') || ' ' || regexp_replace(regexp_extract(regexp_replace(nekontrolets_personas_vards_720_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 1), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') ELSE nekontrolets_personas_vards_720_a END END AS n_nekontrolets_personas_vards_720_a,
        CASE WHEN nekontrolets_personas_vards_2_720_a = '' THEN NULL ELSE CASE WHEN nekontrolets_personas_vards_2_720_a IS NULL OR nekontrolets_personas_vards_2_720_a = '' THEN nekontrolets_personas_vards_2_720_a WHEN regexp_matches(regexp_replace(nekontrolets_personas_vards_2_720_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)') THEN regexp_replace(regexp_extract(regexp_replace(nekontrolets_personas_vards_2_720_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 2), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') || ' ' || regexp_replace(regexp_extract(regexp_replace(nekontrolets_personas_vards_2_720_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 1), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') ELSE nekontrolets_personas_vards_2_720_a END END AS n_nekontrolets_personas_vards_2_720_a,
        CASE WHEN nekontrolets_personas_vards_3_720_a = '' THEN NULL ELSE CASE WHEN nekontrolets_personas_vards_3_720_a IS NULL OR nekontrolets_personas_vards_3_720_a = '' THEN nekontrolets_personas_vards_3_720_a WHEN regexp_matches(regexp_replace(nekontrolets_personas_vards_3_720_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)') THEN regexp_replace(regexp_extract(regexp_replace(nekontrolets_personas_vards_3_720_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 2), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') || ' ' || regexp_replace(regexp_extract(regexp_replace(nekontrolets_personas_vards_3_720_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 1), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') ELSE nekontrolets_personas_vards_3_720_a END END AS n_nekontrolets_personas_vards_3_720_a,
        CASE WHEN nekontrolets_personas_vards_4_720_a = '' THEN NULL ELSE CASE WHEN nekontrolets_personas_vards_4_720_a IS NULL OR nekontrolets_personas_vards_4_720_a = '' THEN nekontrolets_personas_vards_4_720_a WHEN regexp_matches(regexp_replace(nekontrolets_personas_vards_4_720_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)') THEN regexp_replace(regexp_extract(regexp_replace(nekontrolets_personas_vards_4_720_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 2), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') || ' ' || regexp_replace(regexp_extract(regexp_replace(nekontrolets_personas_vards_4_720_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 1), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') ELSE nekontrolets_personas_vards_4_720_a END END AS n_nekontrolets_personas_vards_4_720_a,
        CASE WHEN nekontrolets_personas_vards_5_720_a = '' THEN NULL ELSE CASE WHEN nekontrolets_personas_vards_5_720_a IS NULL OR nekontrolets_personas_vards_5_720_a = '' THEN nekontrolets_personas_vards_5_720_a WHEN regexp_matches(regexp_replace(nekontrolets_personas_vards_5_720_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)') THEN regexp_replace(regexp_extract(regexp_replace(nekontrolets_personas_vards_5_720_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 2), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') || ' ' || regexp_replace(regexp_extract(regexp_replace(nekontrolets_personas_vards_5_720_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 1), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') ELSE nekontrolets_personas_vards_5_720_a END END AS n_nekontrolets_personas_vards_5_720_a,
        coalesce(raksta_nosaukums_245_a, '') || ' ' || coalesce(raksta_nosaukums_245_b, '') AS raksta_nosaukums_245_ab,
        regexp_replace(replace(prieksmets_zanrs_655_a, '.', ''), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') AS genre_clean,
        regexp_replace(replace(prieksmets_institucija_610_a, '.', ''), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') AS institution_clean,
        regexp_replace(regexp_replace(coalesce(raksta_nosaukums_245_a, ''), '[: /]+\z', ''), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') AS title_trimmed,
        regexp_replace(regexp_replace(regexp_extract(raksta_nosaukums_245_b, '(?i)\((?:rež(?:isors?|\.)|режисс[её]р(?:ом|ов|ям|ях|[аыуе])?)([^)]*)\)', 1), '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g'), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') AS credit,
        regexp_replace(CASE WHEN regexp_matches(raksta_nosaukums_245_b, '"([^"]+)"') THEN regexp_extract(raksta_nosaukums_245_b, '"([^"]+)"', 1) END, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') AS quoted_title,
        CASE WHEN regexp_replace(regexp_replace(CASE WHEN regexp_matches(recenzetais_izdevums_500_a, '\{([^}]+)\}') THEN regexp_extract(recenzetais_izdevums_500_a, '\{([^}]+)\}', 1) END, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '\.+\z', '') IS NULL OR regexp_replace(regexp_replace(CASE WHEN regexp_matches(recenzetais_izdevums_500_a, '\{([^}]+)\}') THEN regexp_extract(recenzetais_izdevums_500_a, '\{([^}]+)\}', 1) END, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '\.+\z', '') = '' THEN regexp_replace(regexp_replace(CASE WHEN regexp_matches(recenzetais_izdevums_500_a, '\{([^}]+)\}') THEN regexp_extract(recenzetais_izdevums_500_a, '\{([^}]+)\}', 1) END, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '\.+\z', '') WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(CASE WHEN regexp_matches(recenzetais_izdevums_500_a, '\{([^}]+)\}') THEN regexp_extract(recenzetais_izdevums_500_a, '\{([^}]+)\}', 1) END, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '\.+\z', ''), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)') THEN regexp_replace(regexp_extract(regexp_replace(regexp_replace(regexp_replace(CASE WHEN regexp_matches(recenzetais_izdevums_500_a, '\{([^}]+)\}') THEN regexp_extract(recenzetais_izdevums_500_a, '\{([^}]+)\}', 1) END, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '\.+\z', ''), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 2), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') || ' ' || regexp_replace(regexp_extract(regexp_replace(regexp_replace(regexp_replace(CASE WHEN regexp_matches(recenzetais_izdevums_500_a, '\{([^}]+)\}') THEN regexp_extract(recenzetais_izdevums_500_a, '\{([^}]+)\}', 1) END, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '\.+\z', ''), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 1), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') ELSE regexp_replace(regexp_replace(CASE WHEN regexp_matches(recenzetais_izdevums_500_a, '\{([^}]+)\}') THEN regexp_extract(recenzetais_izdevums_500_a, '\{([^}]+)\}', 1) END, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '\.+\z', '') END AS note_author,
        regexp_replace(regexp_replace(CASE WHEN regexp_matches(recenzetais_izdevums_500_a, '\}([^/]+)/') THEN regexp_extract(recenzetais_izdevums_500_a, '\}([^/]+)/', 1) END, '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g'), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') AS note_title,
        regexp_replace(regexp_replace(CASE WHEN regexp_matches(recenzetais_izdevums_500_a, '/[^:]*:([^,]+)') THEN regexp_extract(recenzetais_izdevums_500_a, '/[^:]*:([^,]+)', 1) END, '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g'), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') AS note_publisher,
        CASE WHEN recenzetais_izdevums_787_a = '' THEN NULL ELSE CASE WHEN recenzetais_izdevums_787_a IS NULL OR recenzetais_izdevums_787_a = '' THEN recenzetais_izdevums_787_a WHEN regexp_matches(regexp_replace(recenzetais_izdevums_787_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)') THEN regexp_replace(regexp_extract(regexp_replace(recenzetais_izdevums_787_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 2), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') || ' ' || regexp_replace(regexp_extract(regexp_replace(recenzetais_izdevums_787_a, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g'), '([^,]+),([^,]+)', 1), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') ELSE recenzetais_izdevums_787_a END END AS book_author_787
    FROM kept
),
resolved AS (
    SELECT *,
        CASE WHEN institution_clean = 'Latvijas Nacionālā opera' THEN 'Latvijas Nacionālā opera un balets' ELSE institution_clean END AS institution_final,
        nullif(array_to_string(list_filter(list_transform(string_split(CASE WHEN regexp_matches(credit, '(?:^| )(\p{Lu}.*)') THEN regexp_extract(credit, '(?:^| )(\p{Lu}.*)', 1) ELSE credit END, ','), lambda p: regexp_replace(p, '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g')), lambda p: p <> ''), ', '), '') AS directors,
        coalesce(book_author_787, note_author) AS book_author,
        coalesce(recenzetais_izdevums_787_t, note_title) AS book_title,
        coalesce(recenzetais_izdevums_787_d, note_publisher) AS book_publisher,
        list_filter([n_autors_100_a, n_papildraksts_700_a, n_papildraksts_2_700_a, n_nekontrolets_personas_vards_720_a, n_nekontrolets_personas_vards_2_720_a, n_nekontrolets_personas_vards_3_720_a, n_nekontrolets_personas_vards_4_720_a, n_nekontrolets_personas_vards_5_720_a], lambda p: p IS NOT NULL AND p <> '') AS visas_personas
    FROM steps
),
final AS (
    SELECT *,
        coalesce(nullif(book_author, ''), directors) AS recenzeta_darba_autors,
        regexp_replace(split_part(coalesce(nullif(book_title, ''), quoted_title, recenzeta_filma_vai_izrade_630_a), ':', 1), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') AS recenzetais_darbs,
        coalesce(nullif(book_publisher, ''), institution_final) AS publisher_source,
        CASE WHEN genre_clean IN ('Grāmatu apskati', 'Latgaliešu dzeja', 'Latviešu bērnu dzeja', 'Krievu dzeja', 'Latviešu jaunatnes proza', 'Latviešu fantastiskā proza', 'Igauņu dzeja', 'Angļu spiegu romāni', 'Dāņu romāni', 'Amerikāņu fantastiskā proza', 'Zviedru detektīvromāni', 'Čehu romāni', 'Latviešu dienasgrāmatu proza', 'Vācu dzeja', 'Latviešu zinātniskā fantastika', 'Somu dzeja', 'Franču esejas', 'Katalāņu romāni', 'Grieķu dzeja', 'Dienvidafrikāņu romāni (angļu valoda)', 'Čehu stāsti', 'Grieķu romāni', 'Latīņu dzeja', 'Zviedru jaunatnes proza', 'Itāliešu esejas', 'Latviešu skolas proza', 'Krievu detektīvromāni', 'Franču detektīvromāni', 'Austriešu dzeja', 'Čigānu dzeja', 'Spāņu dzeja', 'Armēņu vēsturiskā proza', 'Katoļu himnas un dziesmas', 'Franču dzeja', 'Igauņu romāni', 'Krievu zinātniskā fantastika', 'Mīlas dzeja', 'Bulgāru dzeja', 'Azerbaidžāņu dzeja', 'Zviedru bērnu dzeja', 'Zviedru romāni', 'Poļu fantastiskā proza', 'Holandiešu romāni', 'Latgaliešu bērnu dzeja', 'Krievu Ziemassvētku stāsti', 'Igauņu episkā dzeja', 'Grieķu dzeja, hellēnisma', 'Franču piedzīvojumu proza', 'Krievu bērnu dzeja', 'Čehu dzeja', 'Latviešu romantiskā proza', 'Vācu proza', 'Amerikāņu lugas') THEN 'Literatūras recenzijas' ELSE genre_clean END AS recenzijas_tips
    FROM resolved
)
SELECT *,
    CASE WHEN contains(publisher_source, ':') THEN regexp_replace(regexp_extract(publisher_source, ':([^:,]*)', 1), '\A[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+\z', '', 'g') ELSE publisher_source END AS publicetajs_vai_institucija
FROM final
