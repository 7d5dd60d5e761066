-- The four room reports.  Ages come from student_age, which has each student's
-- whole years and its exact age in units of 1/5844 year on the report date.

-- 1: every room with its number of students
SELECT room.id, room.name, count(student.id) AS count
FROM room LEFT JOIN student ON student.room = room.id
GROUP BY room.id, room.name
ORDER BY id;

-- 2: the five rooms with the lowest mean age in whole years
SELECT room.id, room.name, round(CAST(sum(years) AS DECIMAL(20, 0)) / count(years), 2) AS average_age
FROM room LEFT JOIN student_age ON student_age.room = room.id
GROUP BY room.id, room.name
ORDER BY average_age NULLS LAST, id
LIMIT 5;

-- 3: the five rooms with the widest spread of ages
SELECT room.id, room.name, round(CAST(max(units) - min(units) AS DECIMAL(20, 0)) / 5844, 2) AS age_difference
FROM room JOIN student_age ON student_age.room = room.id
GROUP BY room.id, room.name
ORDER BY age_difference DESC, id
LIMIT 5;

-- 4: rooms with more than one distinct sex
SELECT room.id, room.name
FROM room JOIN student ON student.room = room.id
GROUP BY room.id, room.name
HAVING min(sex) <> max(sex)
ORDER BY id;
