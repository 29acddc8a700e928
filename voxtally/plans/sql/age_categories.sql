SELECT row_no, ag, age_category FROM responses
