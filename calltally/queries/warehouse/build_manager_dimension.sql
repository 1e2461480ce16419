SELECT manager_id, manager_name, title FROM manager_reference
