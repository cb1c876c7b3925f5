-- Every stored link cell whose row key starts with 'ENT~'.
SELECT row_key, qualifier, value, ts FROM link_cells WHERE starts_with(row_key, 'ENT~')
