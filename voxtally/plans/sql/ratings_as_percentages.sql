PIVOT (SELECT row_no, column_name, number / scale_top * 100 AS percentage FROM answer_cells)
ON column_name IN (
    'over_sati_with', 'trus_exte_of', 'prof_exte_of', 'bran_bran_outl', 'comp_exte_of', 'ease_of_doin',
    'proc_and_proc', 'cust_focu_inno', 'enga_with_cust', 'orde_of_impo', 'orde_of_impo_1', 'orde_of_impo_2',
    'orde_of_impo_3', 'orde_of_impo_4', 'orde_of_impo_5', 'orde_of_impo_6', 'orde_of_impo_7'
)
USING max(percentage)
