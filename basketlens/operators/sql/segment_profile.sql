SELECT f.household_id, f.segment, f.frequency_segment, f.overall_segment, d.age_desc,
       d.marital_status_code, d.income_desc, d.homeowner_desc, d.hh_comp_desc,
       d.household_size_desc, d.kid_category_desc
FROM features f JOIN demo d ON d.household_id = f.household_id
