-- A reporting table that has every student with the name of the room.
CREATE TABLE IF NOT EXISTS student_room (
    id BIGINT, name STRING, birthday TIMESTAMP_NTZ, sex STRING, room BIGINT, room_name STRING
) USING parquet;

INSERT INTO student_room
SELECT student.id, student.name, student.birthday, student.sex, student.room, room.name
FROM student
LEFT JOIN room ON room.id = student.room
LEFT ANTI JOIN student_room AS held ON held.id = student.id;
