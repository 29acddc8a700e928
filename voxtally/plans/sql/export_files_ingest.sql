SELECT
    file_id, record_no,
    CASE WHEN numbers['i'] = floor(numbers['i']) THEN try_cast(regexp_extract(texts['i'], $numeral, 1) AS BIGINT) END
        AS i,
    CASE WHEN numbers['sect'] = floor(numbers['sect']) THEN try_cast(numbers['sect'] AS BIGINT) END AS sect,
    numbers['over_sati_with'] AS over_sati_with,
    texts['comp_with_whic'] AS comp_with_whic, texts['comp_inte_with'] AS comp_inte_with,
    numbers['trus_exte_of'] AS trus_exte_of, numbers['prof_exte_of'] AS prof_exte_of,
    numbers['bran_bran_outl'] AS bran_bran_outl, numbers['comp_exte_of'] AS comp_exte_of,
    numbers['ease_of_doin'] AS ease_of_doin, numbers['proc_and_proc'] AS proc_and_proc,
    numbers['cust_focu_inno'] AS cust_focu_inno, numbers['enga_with_cust'] AS enga_with_cust,
    numbers['orde_of_impo'] AS orde_of_impo, numbers['orde_of_impo_1'] AS orde_of_impo_1,
    numbers['orde_of_impo_2'] AS orde_of_impo_2, numbers['orde_of_impo_3'] AS orde_of_impo_3,
    numbers['orde_of_impo_4'] AS orde_of_impo_4, numbers['orde_of_impo_5'] AS orde_of_impo_5,
    numbers['orde_of_impo_6'] AS orde_of_impo_6, numbers['orde_of_impo_7'] AS orde_of_impo_7,
    texts['impr_on_cust'] AS impr_on_cust, texts['pref_of_serv'] AS pref_of_serv,
    texts['sati_diss'] AS sati_diss, texts['like_to_reco'] AS like_to_reco,
    texts['mean_of_inte'] AS mean_of_inte, texts['chan_of_inte'] AS chan_of_inte,
    texts['gend'] AS gend, texts['ag'] AS ag, texts['regi'] AS regi, texts['high_educ'] AS high_educ,
    texts['inco'] AS inco, texts['nati'] AS nati, texts['awar_of_surv'] AS awar_of_surv
FROM ingested
