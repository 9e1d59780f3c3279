SELECT DISTINCT operator_id, operator_name AS name_operator FROM evse_register
