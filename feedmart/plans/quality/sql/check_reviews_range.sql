SELECT DISTINCT reviews FROM mart_facts WHERE reviews NOT BETWEEN 1.0 AND 10.0
