-- Lead rows whose trimmed IsDeleted is exactly False.
SELECT run_date, source_file, Id FROM crm_leads WHERE trim(IsDeleted) = 'False'
