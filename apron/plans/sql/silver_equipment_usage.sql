SELECT * FROM may_equipment
