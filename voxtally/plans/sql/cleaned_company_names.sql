SELECT row_no, i, company_name AS comp_inte_with, was_aliased FROM named
