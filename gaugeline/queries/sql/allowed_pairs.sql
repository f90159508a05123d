-- The IDs of the types and methods that go together.
SELECT DISTINCT type_id, method_id, true AS allowed
FROM type_methods JOIN obs_types USING (type_pk) JOIN obs_methods USING (method_pk)
