SELECT * FROM empleo_dependiente WHERE @integer(base) = 105
