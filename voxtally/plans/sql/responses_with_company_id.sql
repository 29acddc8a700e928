SELECT row_no, i, company_name AS comp_inte_with, company_id FROM named JOIN companies USING (company_name)
