SELECT
    row_no, i, company_name AS comp_inte_with, sector AS sect,
    sentiment AS impr_on_cust_sentiment, nps_category, age_category, income_category
FROM named JOIN sentiments USING (row_no)
