SELECT row_no, sentiment AS impr_on_cust_sentiment FROM sentiments
