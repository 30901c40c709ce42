SELECT * FROM post_archive WHERE lang = 'pt'
