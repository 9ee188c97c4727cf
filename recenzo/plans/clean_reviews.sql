-- The clean table: the working columns, some rewritten by the cleaning steps,
-- then the derived columns (from a view named review_steps).
SELECT
    autors_100_4,
    n_autors_100_a AS autors_100_a,
    autors_100_c,
    autors_100_d,
    papildraksts_700_4,
    n_papildraksts_700_a AS papildraksts_700_a,
    papildraksts_700_c,
    papildraksts_700_d,
    papildraksts_2_700_4,
    n_papildraksts_2_700_a AS papildraksts_2_700_a,
    papildraksts_2_700_c,
    papildraksts_2_700_d,
    title_trimmed AS raksta_nosaukums_245_a,
    raksta_nosaukums_245_b,
    raksta_nosaukums_245_c,
    recenzetais_izdevums_787_a,
    recenzetais_izdevums_787_t,
    recenzetais_izdevums_787_d,
    recenzetais_izdevums_500_a,
    recenzeta_filma_vai_izrade_630_a,
    recenzeta_filma_vai_izrade_630_g,
    recenzeta_filma_vai_izrade_630_f,
    avota_nosaukums_773_t,
    avota_nosaukums_773_g,
    elektroniska_adrese_856_u,
    prieksmets_temats_650_a,
    genre_clean AS prieksmets_zanrs_655_a,
    prieksmets_zanrs_655_x,
    institution_final AS prieksmets_institucija_610_a,
    prieksmets_institucija_610_g,
    nekontrolets_personas_vards_720_4,
    n_nekontrolets_personas_vards_720_a AS nekontrolets_personas_vards_720_a,
    nekontrolets_personas_vards_720_c,
    nekontrolets_personas_vards_720_d,
    nekontrolets_personas_vards_2_720_4,
    n_nekontrolets_personas_vards_2_720_a AS nekontrolets_personas_vards_2_720_a,
    nekontrolets_personas_vards_2_720_c,
    nekontrolets_personas_vards_2_720_d,
    nekontrolets_personas_vards_3_720_4,
    n_nekontrolets_personas_vards_3_720_a AS nekontrolets_personas_vards_3_720_a,
    nekontrolets_personas_vards_3_720_c,
    nekontrolets_personas_vards_3_720_d,
    nekontrolets_personas_vards_4_720_4,
    n_nekontrolets_personas_vards_4_720_a AS nekontrolets_personas_vards_4_720_a,
    nekontrolets_personas_vards_4_720_c,
    nekontrolets_personas_vards_4_720_d,
    nekontrolets_personas_vards_5_720_4,
    n_nekontrolets_personas_vards_5_720_a AS nekontrolets_personas_vards_5_720_a,
    nekontrolets_personas_vards_5_720_c,
    nekontrolets_personas_vards_5_720_d,
    gads_008,
    ieraksta_datums_005,
    valoda_041,
    record_id,
    visas_personas,
    raksta_nosaukums_245_ab,
    recenzeta_darba_autors,
    recenzetais_darbs,
    publicetajs_vai_institucija,
    recenzijas_tips
FROM review_steps
