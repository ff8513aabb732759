from cartomill.cli import main

main()
