-- Appointment rows breaking a schema rule, one row per (app_id, reason).
WITH doctor AS (SELECT person_id FROM staff WHERE role = 'doctor'),
nurse AS (SELECT person_id FROM staff WHERE role = 'nurse'),
receptionist AS (SELECT person_id FROM staff WHERE role = 'receptionist'),
repeated AS (SELECT app_id FROM appointment GROUP BY app_id HAVING count(*) > 1)
SELECT DISTINCT app_id, reason FROM (
  SELECT app_id, 'repeated_key' AS reason FROM appointment WHERE app_id IN (SELECT app_id FROM repeated)
  UNION ALL SELECT app_id, 'missing_patient' FROM appointment WHERE patient_id IS NULL
  UNION ALL SELECT app_id, 'missing_doctor' FROM appointment WHERE doctor_id IS NULL
  UNION ALL SELECT app_id, 'unknown_patient' FROM appointment WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT person_id FROM patient WHERE person_id IS NOT NULL)
  UNION ALL SELECT app_id, 'unknown_doctor' FROM appointment WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT person_id FROM doctor)
  UNION ALL SELECT app_id, 'unknown_nurse' FROM appointment WHERE nurse_id IS NOT NULL AND nurse_id NOT IN (SELECT person_id FROM nurse)
  UNION ALL SELECT app_id, 'unknown_receptionist' FROM appointment WHERE rec_id IS NOT NULL AND rec_id NOT IN (SELECT person_id FROM receptionist)
  UNION ALL SELECT app_id, 'room_too_long' FROM appointment WHERE length(rtrim(room, ' ')) > 50
  UNION ALL SELECT app_id, 'empty_room' FROM appointment WHERE regexp_matches(room, '^\s*$')
)
