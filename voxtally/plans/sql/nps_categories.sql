SELECT row_no, score, basis, nps_category FROM responses
