SELECT row_no, inco, income_category FROM responses
