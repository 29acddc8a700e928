SELECT row_no, age_category, region_name, weight FROM response_weights
