SELECT DISTINCT views FROM mart_facts WHERE views NOT BETWEEN 0 AND 10000
