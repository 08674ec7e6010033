from wattmill.cli import main

main()
