SELECT
    row_no, i, sector AS sect, n.over_sati_with, comp_with_whic, company_name AS comp_inte_with,
    n.* EXCLUDE (row_no, over_sati_with),
    impr_on_cust, pref_of_serv, sati_diss, like_to_reco, mean_of_inte, chan_of_inte, gend, ag, regi, high_educ,
    inco, nati, awar_of_surv,
    company_id, sentiment AS impr_on_cust_sentiment, nps_category, age_category, income_category
FROM named
JOIN companies USING (company_name)
JOIN sentiments USING (row_no)
JOIN (
    PIVOT (SELECT row_no, column_name, number FROM answer_cells)
    ON column_name IN (
        'over_sati_with', 'trus_exte_of', 'prof_exte_of', 'bran_bran_outl', 'comp_exte_of', 'ease_of_doin',
        'proc_and_proc', 'cust_focu_inno', 'enga_with_cust', 'orde_of_impo', 'orde_of_impo_1', 'orde_of_impo_2',
        'orde_of_impo_3', 'orde_of_impo_4', 'orde_of_impo_5', 'orde_of_impo_6', 'orde_of_impo_7'
    )
    USING max(number)
) n USING (row_no)
