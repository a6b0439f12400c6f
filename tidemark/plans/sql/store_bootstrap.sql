-- An existing table keeps its rows: the stored profiles as they are.
SELECT username, first_name, last_name, gender, address, post_code, email, dob, registered_date, phone, picture
FROM stored_profiles
